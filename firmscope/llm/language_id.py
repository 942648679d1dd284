"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams of all labelled texts and derives the lower-order continuation
counts. Each language model is two pairs of arrays, sorted by hash. A text is assigned the language
with the lowest cross-entropy in bits per character, and is rejected if that exceeds a threshold
calibrated on held-out texts of the language.

N-grams are never pruned. Models too large for memory are stored in a table and applied one
partition at a time. Apart from unigrams, every entry that a character's probability depends on has
the same pivot: the preceding character. Models are therefore partitioned by language and pivot,
and a text's cost in bits is summed across partitions.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    count_if,
    explode,
    left,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    sha2,
    sort_array,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from firmscope.frames import add_pushdown_barrier, create_literal_df, union_all
from firmscope.llm import arrays
from firmscope.llm.columns import text_or_empty
from firmscope.sources.scratch import Workspace, lookup, materialized, workspace

_CODE_POINTS = 0x110000
# Number of characters hashed per chunk. Longer texts are split into overlapping segments.
_RUN_CHARS = 1 << 20
# One in this many labelled texts is held out of the trial model and used for calibration.
_CALIBRATION_FOLDS = 10
# Text length at which sampling noise affects cross-entropy as much as the topic does.
_NOISY_CHARS = 100
_SHARPNESS_GRID = [2.0**power for power in range(-3, 4)]
_PREDICTION_SCHEMA = "lang string, score double, cross_entropy double, rejected boolean"


@dataclass(frozen=True)
class SortedHashIndex:
    """A mapping from string hashes to numeric values, looked up by binary search."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (`shares`) and per-context backoff weights (`leftovers`).

    A model partition only scores characters that follow one of its `pivots`.
    """

    shares: SortedHashIndex
    leftovers: SortedHashIndex
    pivots: range = range(_CODE_POINTS)

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost in bits of each n-gram's last code point, or 0 outside this partition."""
        if len(self.pivots) == _CODE_POINTS:
            return -np.log2(self.probabilities(ngrams))
        in_partition = (ngrams[:, -2] >= self.pivots.start) & (
            ngrams[:, -2] < self.pivots.stop
        )
        costs = np.zeros(len(ngrams))
        costs[in_partition] = -np.log2(self.probabilities(ngrams[in_partition]))
        return costs

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last code point given the preceding ones."""
        probs = np.full(len(ngrams), 1 / _CODE_POINTS)
        for n in range(1, ngrams.shape[1] + 1):
            discounted = self.shares.get(_hash_ngrams(ngrams[:, -n:]), 0.0)
            probs = (
                discounted
                + self.leftovers.get(_hash_ngrams(ngrams[:, -n:-1]), 1.0) * probs
            )
        return probs


@dataclass(frozen=True)
class LanguageIdentifier:
    """In-memory models keyed by language, with parameters calibrated on held-out texts.

    `typical` is each language's median cross-entropy, `margin` is the maximum accepted excess over
    that median, and `sharpness` scales cross-entropy differences to log-odds.
    """

    order: int
    models: dict[str, CharacterModel]
    typical: dict[str, float] = field(default_factory=dict)
    margin: float = float("inf")
    sharpness: float = 1.0

    @property
    def languages(self) -> list[str]:
        return list(self.models)

    def identified(self, docs: DataFrame) -> DataFrame:
        """Add a `found` column with the `identify` prediction for each row's `text`."""
        return add_pushdown_barrier(
            docs.withColumn("found", self.identify("text")), "found"
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of `lang`, `score` (probability), `cross_entropy` (bits) and `rejected`.

        The full text is scored, and ties are broken by language name. Rejected texts still report
        their closest language. If the text is null or has no letters, or no models were trained,
        the prediction is `und` with score 0 and a null cross-entropy, and is rejected.
        """

        @arrow_udf(_PREDICTION_SCHEMA)
        def language(texts: pa.Array) -> pa.Array:
            return _make_predictor(self)(
                *self.cross_entropies(texts), _has_letter(texts)
            )

        return language(text)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by text and language, and lengths including end padding."""
        bits = np.zeros((len(texts), len(self.models) or 1))
        lengths = np.zeros(len(texts))
        for rows, offsets, ngram_ids, ngrams in _iter_ngram_batches(texts, self.order):
            np.add.at(lengths, rows, np.diff(offsets))
            for column, model in enumerate(self.models.values()):
                costs = model.costs(ngrams)
                np.add.at(
                    bits[:, column],
                    rows,
                    np.add.reduceat(costs[ngram_ids], offsets[:-1]),
                )
        return bits / lengths[:, None], lengths


@dataclass(frozen=True)
class StoredIdentifier:
    """A `LanguageIdentifier` backed by the `shares` table and loaded one partition at a time.

    Each entry of `parts` maps languages to the pivot ranges that the partition covers.
    """

    order: int
    shares: DataFrame
    parts: list[dict[str, range]]
    typical: dict[str, float] = field(default_factory=dict)
    margin: float = float("inf")
    sharpness: float = 1.0

    @property
    def languages(self) -> list[str]:
        return sorted({lang for part in self.parts for lang in part})

    def identified(self, docs: DataFrame) -> DataFrame:
        """Add a `found` column with the prediction for `text`, combining all model partitions."""
        predict = _make_predictor(self)
        num_languages = len(self.languages)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
                predictions = predict(
                    *_read_entropies(num_languages, batch), has_letter
                )
                yield pa.record_batch({"digest": batch["digest"], "found": predictions})

        with workspace(docs.sparkSession, "entropies") as scratch:
            schema = f"digest string, found struct<{_PREDICTION_SCHEMA}>"
            predictions = lookup(
                self.entropy_table(docs, scratch).mapInArrow(predict_batches, schema)
            )
        joined = docs.drop("found").join(
            predictions, _digest() == predictions["digest"], "left"
        )
        return joined.drop(predictions["digest"])

    def models_of(self, part: dict[str, range]) -> dict[str, CharacterModel]:
        """Load one model partition into memory."""
        bounds = [
            (lang, pivots.start, pivots.stop - 1) for lang, pivots in part.items()
        ]
        bounds = create_literal_df(
            self.shares.sparkSession, bounds, "lang string, low int, high int"
        )
        in_partition = (col("n") == 1) | col("pivot").between(col("low"), col("high"))
        models = _build_models(
            self.shares.join(bounds, "lang").filter(in_partition).toArrow(), self.order
        )
        return {
            lang: replace(model, pivots=part[lang]) for lang, model in models.items()
        }

    def entropy_table(self, docs: DataFrame, scratch: Workspace) -> DataFrame:
        """Return per-language `entropies`, `size` and `has_letter` for each text `digest`.

        The texts are scanned once per model partition and are never shuffled.
        """
        texts = docs.select(_digest().alias("digest"), "text")
        partial_scores = []
        schema = (
            "digest string, size double, has_letter boolean, entropies array<double>"
        )
        for part_id, part in enumerate(self.parts):
            identifier = LanguageIdentifier(self.order, self.models_of(part))
            scored = texts.mapInArrow(
                partial(_score_partition, identifier, self.languages), schema
            )
            partial_scores.append(
                scratch.store(scored.withColumn("part", lit(part_id)))
            )
        totals = aggregate(
            sort_array(collect_list(struct("part", "entropies"))),
            array_repeat(lit(0.0), len(self.languages)),
            lambda acc, part: zip_with(acc, part["entropies"], lambda a, b: a + b),
        )
        deduplicated = union_all(partial_scores).dropDuplicates(["digest", "part"])
        return deduplicated.groupBy("digest", "size", "has_letter").agg(
            totals.alias("entropies")
        )


Identifier = LanguageIdentifier | StoredIdentifier


def fit_language_identifier(
    examples: DataFrame,
    order: int = 4,
    max_entries: int = 2_000_000,
    false_rejection_rate: float = 0.002,
    min_margin: float = 1.0,
) -> Identifier:
    """Train on all rows that have a non-null `lang` and at least one letter in `text`.

    Rows are not deduplicated, and other columns are ignored. Models with more than `max_entries`
    n-grams are split into partitions of that size, or larger if a single pivot has more n-grams.
    This costs one scan of the texts per partition and does not affect the results. The margin is
    calibrated to reject a `false_rejection_rate` fraction of held-out texts, but is at least
    `min_margin` bits. With too few examples for a held-out set, no text with a letter is rejected.
    """
    arrays.use_small_batches(examples.sparkSession)
    examples = examples.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        "text",
        "lang",
        (pmod(xxhash64("text"), _CALIBRATION_FOLDS) == 0).alias("held_out"),
    )
    with workspace(examples.sparkSession, "languages") as scratch:
        ngram_probs, num_entries = _discounted_shares(
            _count_ngrams(examples, order, scratch)
        )
        if num_entries <= max_entries:
            table = ngram_probs.toArrow()
            trial = LanguageIdentifier(
                order, _build_models(table.filter(pc.field("trial")), order)
            )
            final = LanguageIdentifier(
                order, _build_models(table.filter(~pc.field("trial")), order)
            )
        else:
            trial = _partition_models(
                scratch.store(ngram_probs.filter("trial")), order, max_entries
            )
            final = _partition_models(
                materialized(ngram_probs.filter(~col("trial"))), order, max_entries
            )
        if not trial.languages:
            return final
        held_out = examples.filter(col("held_out") & col("lang").isin(trial.languages))
        metrics, count = scratch.counted(_evaluate_held_out(held_out, trial, scratch))
        return (
            _calibrate(final, metrics, false_rejection_rate, min_margin)
            if count
            else final
        )


def _count_ngrams(examples: DataFrame, order: int, scratch: Workspace) -> DataFrame:
    """Return raw counts for the highest-order n-grams and continuation counts for lower orders."""
    schema = "lang string, held_out boolean, gram string, count long"
    trial_flags = when(col("held_out"), lit([False])).otherwise(lit([False, True]))
    raw_counts = scratch.store(
        examples.mapInArrow(partial(_count_partition, order), schema)
        .withColumn("trial", explode(trial_flags))
        .groupBy("trial", "lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    suffixes = array(*(substring("gram", -n, n) for n in range(2, order + 1)))
    continuations = (
        raw_counts.select("trial", "lang", explode(suffixes).alias("ending"))
        .distinct()
        .groupBy("trial", "lang", substring("ending", 2, order).alias("gram"))
        .count()
    )
    return scratch.store(
        raw_counts.unionByName(continuations).withColumn("n", length("gram"))
    )


def _count_partition(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in (
            pa.table(batch).group_by(["lang", "held_out"]).aggregate([]).to_pylist()
        ):
            in_group = pc.and_(
                *(pc.equal(batch[name], value) for name, value in group.items())
            )
            for _, _, ngram_ids, ngrams in _iter_ngram_batches(
                batch["text"].filter(in_group), order
            ):
                labels = {
                    name: pa.repeat(value, len(ngrams)) for name, value in group.items()
                }
                counts = {
                    "gram": ngrams.view(f"<U{order}").ravel(),
                    "count": np.bincount(ngram_ids),
                }
                yield pa.record_batch(labels | counts)


def _discounted_shares(counts: DataFrame) -> tuple[DataFrame, int]:
    """Return each n-gram's discounted conditional probability and the final models' entry count."""
    group_keys = ["trial", "lang", "n"]
    count = col("count")
    n1 = count_if(count == 1)
    n2 = count_if(count == 2)
    # Ney's discount estimate, smoothed to avoid 0 and 1 when there are few rare n-grams.
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    stats = (
        counts.groupBy(group_keys)
        .agg(F.count("*").alias("entries"), discount)
        .collect()
    )
    schema = "trial boolean, lang string, n int, entries long, discount double"
    context_window = Window.partitionBy("trial", "lang", left("gram", col("n") - 1))
    ngram_probs = (
        counts.withColumn("total", F.sum(count).over(context_window))
        .join(create_literal_df(counts.sparkSession, stats, schema), group_keys)
        .select(
            *group_keys,
            "gram",
            ((count - col("discount")) / col("total")).alias("share"),
        )
    )
    return ngram_probs, sum(row.entries for row in stats if not row.trial)


def _partition_models(
    ngram_probs: DataFrame, order: int, max_entries: int
) -> StoredIdentifier:
    """Pack partitions greedily, replicating unigrams (pivot 0) across a language's partitions."""
    pivot = when(col("n") > 1, F.ascii(substring("gram", -2, 1))).otherwise(0)
    ngram_probs = ngram_probs.withColumn("pivot", pivot)
    counts_by_language = defaultdict(dict)
    for lang, code_point, count in sorted(
        ngram_probs.groupBy("lang", "pivot").count().collect()
    ):
        counts_by_language[lang][code_point] = count

    parts, part_size = [{}], 0
    for lang, counts in counts_by_language.items():
        unigram_count, start = counts.pop(0), 0
        for code_point, count in counts.items() or [(0, 0)]:
            new_entries = count + unigram_count * (lang not in parts[-1])
            if part_size and part_size + new_entries > max_entries:
                if lang in parts[-1]:
                    parts[-1][lang], start = range(start, code_point), code_point
                parts.append({})
                part_size, new_entries = 0, count + unigram_count
            parts[-1][lang] = range(start, _CODE_POINTS)
            part_size += new_entries
    return StoredIdentifier(order, ngram_probs, parts)


def _build_models(ngram_probs: pa.Table, order: int) -> dict[str, CharacterModel]:
    models = {}
    for lang in sorted(ngram_probs["lang"].unique().to_pylist()):
        per_order = []
        for n in range(1, order + 1):
            rows = ngram_probs.filter((pc.field("lang") == lang) & (pc.field("n") == n))
            ngrams = _code_points(rows["gram"].to_pylist()).reshape(-1, n)
            per_order.append(
                (
                    _hash_ngrams(ngrams),
                    _hash_ngrams(ngrams[:, :-1]),
                    rows["share"].to_numpy(),
                )
            )
        keys, contexts, values = map(np.concatenate, zip(*per_order))
        sort_indices = np.argsort(keys)
        contexts, context_ids = np.unique(contexts[sort_indices], return_inverse=True)
        models[lang] = CharacterModel(
            SortedHashIndex(keys[sort_indices], values[sort_indices]),
            SortedHashIndex(
                contexts, 1 - np.bincount(context_ids, values[sort_indices])
            ),
        )
    return models


def _digest() -> Column:
    return sha2(text_or_empty(), 256)


def _score_partition(
    part: LanguageIdentifier, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lang_indices = [languages.index(lang) for lang in part.languages]
    for batch in batches:
        entropies = np.zeros((len(batch), len(languages)))
        entropies[:, lang_indices], lengths = part.cross_entropies(batch["text"])
        scored = {
            "digest": batch["digest"],
            "size": lengths,
            "has_letter": _has_letter(batch["text"]),
            "entropies": pa.array(list(entropies), pa.list_(pa.float64())),
        }
        yield pa.record_batch(scored)


def _read_entropies(width: int, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        batch["entropies"].flatten().to_numpy().reshape(-1, width),
        batch["size"].to_numpy(),
    )


def _compute_entropies(
    held: LanguageIdentifier, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return held.cross_entropies(batch["text"])


def _make_predictor(identifier: Identifier) -> Callable[..., pa.Array]:
    """Build a function that maps cross-entropies to predictions.

    The closure captures no model tables, so none are serialized into tasks.
    """
    is_trained = bool(identifier.languages)
    labels = identifier.languages or ["und"]
    margin = identifier.margin
    sharpness = identifier.sharpness
    max_median = max(identifier.typical.values(), default=0.0)
    medians = np.array([identifier.typical.get(lang, max_median) for lang in labels])

    def predict(
        entropies: np.ndarray, lengths: np.ndarray, has_letter: np.ndarray
    ) -> pa.Array:
        is_scorable = has_letter & is_trained
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        excess = (min_entropy - medians[best_index]) / np.sqrt(
            1 + _NOISY_CHARS / lengths
        )
        predictions = {
            "lang": np.where(is_scorable, np.array(labels)[best_index], "und"),
            "score": is_scorable
            * _posteriors(entropies, lengths, sharpness).max(axis=1),
            "cross_entropy": pa.array(min_entropy, mask=~is_scorable),
            "rejected": ~is_scorable | (excess > margin),
        }
        return pa.record_batch(predictions).to_struct_array()

    return predict


def _evaluate_held_out(
    held_out: DataFrame, identifier: Identifier, scratch: Workspace
) -> DataFrame:
    """Return each text's cross-entropy under its true language and log loss at each sharpness."""
    languages = identifier.languages
    if isinstance(identifier, StoredIdentifier):
        scored = identifier.entropy_table(held_out, scratch)
        held_out = held_out.select("lang", _digest().alias("digest")).join(
            scored, "digest"
        )
        get_entropies = partial(_read_entropies, len(languages))
    else:
        get_entropies = partial(_compute_entropies, identifier)

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropies, lengths = get_entropies(batch)
            lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            label_index = np.arange(len(batch)), lang_indices
            probs = [
                _posteriors(entropies, lengths, s)[label_index] for s in _SHARPNESS_GRID
            ]
            losses = list(-np.log(np.maximum(np.transpose(probs), 1e-9)))
            yield pa.record_batch(
                {
                    "lang": batch["lang"],
                    "size": lengths,
                    "entropy": entropies[label_index],
                    "losses": losses,
                }
            )

    schema = "lang string, size double, entropy double, losses array<double>"
    return held_out.mapInArrow(evaluate_batches, schema)


def _calibrate(
    identifier: Identifier,
    metrics: DataFrame,
    false_rejection_rate: float,
    min_margin: float,
) -> Identifier:
    medians = dict(
        metrics.groupBy("lang").agg(percentile_approx("entropy", 0.5)).collect()
    )
    expected = map_from_arrays(lit(list(medians)), lit(list(medians.values())))[
        col("lang")
    ]
    excess = (col("entropy") - expected) / sqrt(1 + _NOISY_CHARS / col("size"))
    margin, *losses = metrics.agg(
        percentile_approx(excess, 1.0 - false_rejection_rate),
        *(F.sum(col("losses")[i]) for i in range(len(_SHARPNESS_GRID))),
    ).first()
    sharpness = _SHARPNESS_GRID[np.argmin(losses)]
    margin = max(margin, min_margin)
    return replace(identifier, typical=medians, margin=margin, sharpness=sharpness)


def _posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return language posteriors. Characters are correlated, so log-odds scale by sqrt(length)."""
    deltas = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp2(-sharpness * np.sqrt(lengths)[:, None] * deltas)
    return odds / odds.sum(axis=1, keepdims=True)


def _has_letter(texts: pa.Array) -> np.ndarray:
    matches = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
    return matches.to_numpy(zero_copy_only=False)


def _code_points(strings: list[str]) -> np.ndarray:
    return np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= arrays.GOLDEN_RATIO_64
        hashes += column
    return hashes


def _iter_text_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[list[int], list[str]]]:
    """Lowercase and space-pad the texts, and yield chunks of `(row indices, segments)`."""
    rows, segments, chunk_size = [], [], 0
    for row, text in enumerate(texts.cast(pa.large_binary())):
        padded = (
            " " * (order - 1)
            + (text.as_py() or b"").decode(errors="replace").lower()
            + " "
        )
        for start in range(0, len(padded) - order + 1, _RUN_CHARS):
            rows.append(row)
            segments.append(padded[start : start + _RUN_CHARS + order - 1])
            chunk_size += len(segments[-1])
            if chunk_size >= _RUN_CHARS:
                yield rows, segments
                rows, segments, chunk_size = [], [], 0
    if segments:
        yield rows, segments


def _iter_ngram_batches(texts: pa.Array, order: int) -> Iterator[tuple]:
    """Yield `(row indices, segment offsets, n-gram ids, distinct n-grams)` for each chunk.

    N-grams are dictionary-encoded, so only the distinct ones need to be looked up. Control
    characters are treated as spaces.
    """
    for rows, segments in _iter_text_chunks(texts, order):
        code_points = np.maximum(_code_points(segments), ord(" "))
        windows = np.lib.stride_tricks.sliding_window_view(code_points, order)
        lengths = np.array([len(segment) for segment in segments])
        in_segment = np.ones(len(windows), bool)
        in_segment[np.cumsum(lengths)[:-1, None] - np.arange(1, order)] = False
        encoded = pa.array(_hash_ngrams(windows)[in_segment]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.intp)
        window_indices = np.empty(len(encoded.dictionary), np.intp)
        window_indices[ngram_ids] = np.flatnonzero(in_segment)
        yield rows, arrays.sizes_to_offsets(lengths - order + 1), ngram_ids, windows[
            window_indices
        ]
