"""Synthetic landing files covering every failure mode, and a single-machine reference reader."""

import csv
import io
import re
import zipfile
import zlib
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow.parquet as pq

from firmscope.schemas import STAGING_COLUMNS
from tests.made_up import generate_dirty_registry
from tests.support import build_zip_archive, zipped

OLD, NEW = "2026-06-14", "2026-07-19"


def faulty_landing() -> dict[str, bytes]:
    registry = generate_dirty_registry()
    establishments = registry["estabelecimentos"]
    rekeyed_rows = [
        {**row, "cnpj_ordem": f"{index % 70:04d}"}
        for index, row in enumerate(establishments)
    ]
    company_record = '"1";"AÇÃO";"";"";"";"";""'
    uncompressed_zip = zipped("01;BRASIL\n", compression=zipfile.ZIP_STORED)
    return {
        f"{OLD}/Estabelecimentos0.zip": build_zip_archive(
            "estabelecimentos", rekeyed_rows[:150]
        ),
        f"{OLD}/Estabelecimentos1.zip": b"",
        f"{NEW}/Estabelecimentos0.zip": build_zip_archive(
            "estabelecimentos", rekeyed_rows[100:300]
        ),
        f"{NEW}/Estabelecimentos12.zip": build_zip_archive(
            "estabelecimentos", rekeyed_rows[50:120]
        ),
        f"{NEW}/Estabelecimentos2.zip": zipped(";" * 29 + "\n" + ";" * 30 + "\n"),
        f"{NEW}/Cnaes.zip": build_zip_archive("cnaes", registry["cnaes"]),
        f"{NEW}/Municipios.zip": zipped(
            '01;OLHO D"ÁGUA\r\n\r\n02;"DUAS\r\nLINHAS"\r\n#3;\\'
        ),
        f"{NEW}/Motivos.zip": zipped('01;"SEM FIM'),
        f"{NEW}/Paises.zip": uncompressed_zip.replace(b"BRASIL", b"BRAZIL"),
        f"{NEW}/Empresas0.zip": build_zip_archive("empresas", registry["empresas"]),
        f"{NEW}/Empresas1.zip": zipped(company_record + '\n"2";"NUL\0";;;;;'),
        f"{NEW}/Empresas2.zip": zipped(company_record, company_record),
        f"{NEW}/Empresas3.zip": zipped(),
        f"{NEW}/Empresas4.zip": zipped(company_record)[:-30],
        f"{NEW}/Empresas5.zip": b"",
        f"{NEW}/Empresas6.zip": b"<html>not found</html>",
        f"{NEW}/Empresas7.zip.part": zipped(company_record),
        f"{NEW}/Empresas8.ZIP": zipped(company_record),
        f"{NEW}/Empresas9 (1).zip": zipped(company_record),
        f"{NEW}/Simples.zip": zipped(""),
        f"{NEW}/empresas10.zip": zipped(company_record),
        f"{NEW}/EmpresasX0.zip": zipped(company_record),
        f"{NEW}/deeper/Socios0.zip": zipped(";" * 10),
        "2026-05-99/LEIAME.txt": b"no archives here",
        "2026-09-13_teste/Empresas0.zip": zipped(company_record),
        "2026-12-31": b"a file, not a folder",
    }


def as_table_rows(files: Mapping[str, bytes]) -> list[dict]:
    landed_at = datetime(2026, 7, 20, tzinfo=UTC)
    return [
        {"caminho": path, "modificado_em": landed_at, "conteudo": content}
        for path, content in files.items()
    ]


class Archive(NamedTuple):
    """A parsed archive. `text` is None if it is unreadable; `records` is None if it cannot load."""

    release: str
    name: str
    table: str | None
    text: str | None
    records: list[tuple] | None


def read_archives(folder: str, release: str | None = None) -> list[Archive]:
    """Parse the archives in a folder's landing file table using the Python standard library."""
    archives = []
    for file in pq.read_table(f"{folder}/arquivos.parquet").to_pylist():
        match = re.fullmatch(
            r"(20\d\d-\d\d-\d\d)/(([A-Za-z]*)[^/]*)\.zip", file["caminho"]
        )
        if match and release in (None, match[1]):
            table = next(
                (name for name in STAGING_COLUMNS if name.title() == match[3]), None
            )
            text = _read_single_member(file["conteudo"])
            records = (
                _parse_records(text, table) if table and text is not None else None
            )
            archives.append(Archive(match[1], match[2], table, text, records))
    return archives


def valid_records(archives: list[Archive], table: str) -> list[tuple]:
    return [
        record
        for file in archives
        if file.table == table
        for record in file.records or ()
    ]


def _read_single_member(content: bytes) -> str | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            (member,) = archive.namelist()
            return archive.read(member).decode("latin-1")
    except (zipfile.BadZipFile, zlib.error, ValueError):
        return None


def _parse_records(text: str, table: str) -> list[tuple] | None:
    try:
        rows = list(
            filter(None, csv.reader(io.StringIO(text, ""), delimiter=";", strict=True))
        )
    except csv.Error:
        return None
    if any(len(row) != len(STAGING_COLUMNS[table]) for row in rows):
        return None
    return [tuple(field or None for field in row) for row in rows]
