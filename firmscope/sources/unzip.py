"""Landing file readers that run as Python code inside Spark tasks.

Spark has no zip codec, and its CSV reader alters line breaks. A file is a mapping with its bytes
in `conteudo` or its location in `uri`. Files are streamed, so memory use grows only with the
longest valid record. This module imports nothing from the package: it is serialized with the
tasks, so the package does not need to be installed on executors.
"""

import codecs
import hashlib
import io
import lzma
import re
import struct
import uuid
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain
from urllib.parse import quote

from pyarrow import fs

ENCODING = "ISO-8859-1"
CHUNK_BYTES = 1 << 20

# Buffer limit for a partial record, in characters. Longer records are re-read from the source.
HELD_CHARS = 4 << 20

# Consecutive valid records required to treat a line start as a record boundary.
_LOOKAHEAD_RECORDS = 8

# A Spark row is backed by a single Java array, which limits its size.
_MAX_SPARK_ROW_BYTES = (1 << 31) - 1

_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|(?!")(?:[^;\r\n]++|\r(?!\n))*+)'


class UnreadableArchive(Exception):
    """The file is not a valid single-member zip, or cannot be decoded with its encoding."""


class MalformedRecord(Exception):
    """The archive is readable, but a record does not match the table's format."""


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe="/:@"))


def member_text(archive: Mapping) -> Iterator[str]:
    """Yield decoded text chunks from the archive's single member.

    Storage errors do not indicate a corrupt archive, so they fail the task and Spark retries it.
    """
    if archive["conteudo"] is not None:
        source = io.BytesIO(archive["conteudo"])
        corruption_errors = (*_CORRUPT_ARCHIVE_ERRORS, OSError)
    else:
        filesystem, path = resolve(archive["uri"])
        source = filesystem.open_input_file(path)
        corruption_errors = _CORRUPT_ARCHIVE_ERRORS
    try:
        with source, zipfile.ZipFile(source) as zip_file:
            members = zip_file.infolist()
            if len(members) != 1:
                raise UnreadableArchive(
                    f"the zip has {len(members)} members instead of one"
                )
            if members[0].compress_type == zipfile.ZIP_BZIP2:
                # The bzip2 codec raises OSError on corrupt data.
                corruption_errors = (*_CORRUPT_ARCHIVE_ERRORS, OSError)
            with zip_file.open(members[0]) as member:
                for chunk in iter(lambda: member.read(CHUNK_BYTES), b""):
                    yield chunk.decode(ENCODING)
    except corruption_errors as error:
        raise UnreadableArchive(f"not a readable zip: {error}") from error


def plain_text(file: Mapping, encoding: str = "UTF-8") -> Iterator[str]:
    """Yield decoded text chunks from an uncompressed file.

    If `file` specifies a byte range, only the bytes from `inicio` to `fim` are read.
    """
    if file["conteudo"] is not None:
        source = io.BytesIO(file["conteudo"])
    else:
        filesystem, path = resolve(file["uri"])
        source = filesystem.open_input_file(path)
    end = file.get("fim")

    def read_chunk() -> bytes:
        return source.read(
            CHUNK_BYTES if end is None else min(CHUNK_BYTES, end - source.tell())
        )

    try:
        with source:
            source.seek(file.get("inicio") or 0)
            yield from codecs.iterdecode(iter(read_chunk, b""), encoding)
    except UnicodeDecodeError as error:
        raise UnreadableArchive(f"not {encoding} text: {error.reason}") from error


def guess_record_start(uri: str, offset: int, num_fields: int) -> int:
    """Return the first line start after byte `offset` that is followed by valid records, or EOF.

    The position may still be inside a quoted field; only parsing the preceding text can detect that.
    """
    if offset == 0:
        return 0
    filesystem, path = resolve(uri)
    with filesystem.open_input_file(path) as source:
        size = source.size()
        lookahead = source.read_at(CHUNK_BYTES, offset).decode(ENCODING)
    line_pattern = (
        rf"(?:{_FIELD_PATTERN}(?:;{_FIELD_PATTERN}){{{num_fields - 1}}}+)?\r?\n"
    )
    if match := re.search(
        rf"\n(?=(?:{line_pattern}){{{_LOOKAHEAD_RECORDS}}})", lookahead
    ):
        return offset + match.end()
    if offset + len(lookahead) == size:
        return size
    raise MalformedRecord(f"no record starts near byte {offset}")


def _compile_record_pattern(num_fields: int) -> re.Pattern:
    """Compile a regex that matches a complete record, an empty line, or else all remaining text.

    Nearly all records have every field quoted and no embedded quotes, so that case has a fast path.
    """
    fast_pattern = ";".join(['"[^"]*+"'] * num_fields)
    general_pattern = rf"{_FIELD_PATTERN}(?:;{_FIELD_PATTERN}){{{num_fields - 1}}}+"
    return re.compile(rf"({fast_pattern}|{general_pattern})\r?\n|\r?\n|(.+)", re.DOTALL)


def _compact_partial_record(rest: str, num_fields: int) -> str:
    """Reduce a partial record to a short prefix with the same field position and parser state."""
    delimited_field = re.compile(f"{_FIELD_PATTERN};")
    field_count = 0
    position = 0
    while field_count < num_fields and (match := delimited_field.match(rest, position)):
        field_count = field_count + 1
        position = match.end()
    last_field = rest[position:]
    if field_count == num_fields or re.match(rf"{_FIELD_PATTERN}\r?\n", last_field):
        raise MalformedRecord(f"does not have {num_fields} fields")
    if not last_field.startswith('"'):
        return ";" * field_count + last_field[:1] + last_field[1:][-1:]
    suffix = last_field[re.match(r'(?:"[^"]*+")*+', last_field).end() :]
    if suffix in ("", "\r"):
        return ";" * field_count + '""' + suffix
    if suffix.startswith('"'):
        return ";" * field_count + '"'
    raise MalformedRecord("has an unclosed quote")


def _span_reader(read_chunks: Callable[[], Iterable[str]]) -> Callable[[int, int], str]:
    """Return a function that reads text spans in increasing offset order, in one extra pass."""
    chunks, chunk, offset = iter(read_chunks()), "", 0

    def read_span(start: int, end: int) -> str:
        nonlocal chunk, offset
        parts = []
        while True:
            parts.append(chunk[max(start - offset, 0) : end - offset])
            if offset + len(chunk) >= end:
                return "".join(parts)
            chunk, offset = next(chunks), offset + len(chunk)

    return read_span


def record_blocks(
    read_chunks: Callable[[], Iterable[str]], num_fields: int
) -> Iterator[list[str]]:
    """Split text chunks into lists of complete, unparsed records with `num_fields` fields each.

    Empty lines are skipped. A partial record is compacted before it is matched with the next chunk,
    so neither the validation result nor the memory used for an unclosed quote depends on its length.
    The input is drained even after a malformed record, because the checksum is only verified at EOF.
    """
    pattern = _compile_record_pattern(num_fields)
    chunks = filter(None, read_chunks())
    read_span = _span_reader(read_chunks)
    prefix = ""
    buffer = ""
    start = 0
    offset = 0
    record_count = 0
    for chunk in chain(chunks, ["\n"]):
        matches = pattern.findall(prefix + chunk)
        records = [record for record, _ in matches if record]
        rest = matches[-1][1]
        if prefix and matches[0][0]:
            end = offset + len(records[0]) - len(prefix)
            if end - start > _MAX_SPARK_ROW_BYTES:
                raise OverflowError(
                    f"record {record_count + 1} is longer than Spark can hold in a row"
                )
            is_buffered = len(buffer) == offset - start
            records[0] = (
                (buffer + chunk)[: end - start]
                if is_buffered
                else read_span(start, end)
            )
        if records:
            record_count += len(records)
            yield records

        offset += len(chunk)
        if len(rest) <= len(chunk):
            buffer, start = rest, offset - len(rest)
        elif len(buffer) < HELD_CHARS:
            buffer += chunk
        try:
            prefix = _compact_partial_record(rest, num_fields)
        except MalformedRecord as error:
            deque(chunks, maxlen=0)
            raise MalformedRecord(f"record {record_count + 1} {error}") from None
    if prefix:
        raise MalformedRecord(f"record {record_count + 1} has an unclosed quote")


def extract(archive: Mapping, target_uri: str) -> tuple[int, str]:
    """Extract the member as UTF-8 unless the target exists; return the file's size and SHA-256.

    Each attempt writes to a unique temporary file and renames it on completion.
    """
    filesystem, target_path = resolve(target_uri)
    if filesystem.get_file_info(target_path).is_file:
        with filesystem.open_input_file(target_path) as existing_file:
            digest = hashlib.sha256()
            for data in iter(lambda: existing_file.read(CHUNK_BYTES), b""):
                digest.update(data)
            return existing_file.size(), digest.hexdigest()

    folder = target_path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
    filesystem.create_dir(folder)
    size, digest = 0, hashlib.sha256()
    output = filesystem.open_output_stream(temp_path)
    try:
        with output:
            for data in map(str.encode, member_text(archive)):
                size += output.write(data)
                digest.update(data)
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, target_path)
    return size, digest.hexdigest()
