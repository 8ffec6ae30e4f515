"""Detect license statements in text using only built-in Spark functions.

Text is tokenized into lowercase alphanumeric words and three-word shingles, then split into overlapping windows of
shingles. MinHash LSH finds candidate templates with a similar window through a broadcast join in the scan stage.
Only the passages around these collisions are shuffled. Each is then verified by exact containment: the fraction of
the template's shingles that appear in the passage.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.functions.names import as_column
from tallyloom.functions.values import all_of
from tallyloom.llm.license_templates import LicenseTemplate, standard_templates
from tallyloom.operators.joins import lookup
from tallyloom.sources.literals import create_literal_df

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 4
WINDOW_STEP = 2
MIN_CONTAINMENT = 0.8
COLLISION_PROBABILITY = 0.9999

# Use as many rows per band as possible without exceeding this band count, since each band costs a probe per window.
PREFERRED_BANDS = 33
MAX_BAND_ROWS = 3

_WINDOW_COLUMNS = [f"shingle_{i}" for i in range(WINDOW_SHINGLES)]


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters for one template.

    A copy that retains ``needed`` of the template's shingles has ``chances`` disjoint windows. Each shares ``overlap``
    shingles with a template window, which gives a Jaccard index of ``similarity``.
    """

    needed: int
    overlap: int
    similarity: float
    chances: int
    rows: int
    bands: int

    @property
    def collision_probability(self) -> float:
        """Lower bound on the probability, over hash functions, that such a copy collides in at least one band."""
        return 1 - (1 - self.similarity**self.rows) ** (self.bands * self.chances)

    @classmethod
    def for_template(
        cls, num_shingles: int, min_containment: float, probability: float
    ) -> Banding:
        """Choose parameters that reach ``probability`` for any copy with word substitutions, insertions or deletions.

        Each edit inside a copy removes at least two shingles, so the remaining shingles form few contiguous runs.
        """
        min_shared = math.ceil(Fraction(str(min_containment)) * num_shingles)
        max_runs = (num_shingles - min_shared) // (SHINGLE_WORDS - 1) + 1
        overlap = min(
            math.ceil(min_shared / max_runs), WINDOW_SHINGLES - WINDOW_STEP + 1
        )
        similarity = overlap / (
            WINDOW_SHINGLES + min(num_shingles, WINDOW_SHINGLES) - overlap
        )
        num_windows = max(
            1, (min_shared - (WINDOW_SHINGLES - 1) * max_runs) // WINDOW_SHINGLES
        )

        def required_bands(band_rows: int) -> int:
            return math.ceil(
                math.log1p(-probability)
                / (num_windows * math.log1p(-(similarity**band_rows)))
            )

        band_rows = max(
            (
                n
                for n in range(1, MAX_BAND_ROWS + 1)
                if required_bands(n) <= PREFERRED_BANDS
            ),
            default=1,
        )
        return cls(
            min_shared,
            overlap,
            similarity,
            num_windows,
            band_rows,
            required_bands(band_rows),
        )


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_containment: float = MIN_CONTAINMENT,
    probability: float = COLLISION_PROBABILITY,
) -> DataFrame:
    """Return one row per ``key`` and matched ``license``, with the best template's ``containment`` and ``n_shared``.

    Containment is the fraction of a template's distinct shingles found in a single passage (about four times the
    template's length) and must be at least ``min_containment``. Null and empty texts never match. Rows with the same
    key, including null, are treated as one document. Other columns are ignored.

    Templates are defined in code, so the size of the broadcast index is independent of the corpus: a few hundred
    rows for a notice, and one row per word for a long template.
    """
    if not (0 < min_containment <= 1 and 0 < probability < 1):
        raise ValueError(
            "the containment must be above 0 and at most 1, and the probability between 0 and 1"
        )
    active_templates = standard_templates() if templates is None else templates
    templates_df, max_bands = _build_template_table(
        docs.sparkSession, active_templates, min_containment, probability
    )

    tokenized_df = docs.select(
        as_column(key).alias("key"),
        _words(as_column(text).cast("string")).alias("words"),
    )
    probes_df = _explode_windows(tokenized_df, WINDOW_STEP).withColumn(
        "band", _explode_bands(lit(max_bands))
    )
    collisions_df = probes_df.join(
        broadcast(_build_band_index(templates_df)), _is_band_match()
    )

    # Align passage starts to a grid, so the many collisions from one copy deduplicate to two or three passages.
    passage_start = greatest(expr("start div reach") - 1, lit(0)) * col("reach")
    passage = F.slice("words", passage_start.cast("int") + 1, 3 * col("reach"))
    candidates_df = collisions_df.select(
        "key", "template", concat_ws(" ", passage).alias("passage")
    ).distinct()

    details_df = templates_df.select("template", "license", "shingles", "needed")
    joined_df = candidates_df.withColumn("words", split("passage", " ")).join(
        broadcast(details_df), "template"
    )
    n_shared = F.size(array_intersect("shingles", _shingles(col("words"))))
    grouped = joined_df.groupBy(
        "key", "template", "license", "needed", F.size("shingles").alias("size")
    )
    verified_df = grouped.agg(F.max(n_shared).alias("n_shared")).filter(
        "n_shared >= needed"
    )
    match_score = struct(
        (col("n_shared") / col("size")).alias("containment"), "n_shared"
    )
    best_matches_df = verified_df.groupBy("key", "license").agg(
        F.max(match_score).alias("evidence")
    )
    return best_matches_df.select(col("key").alias(key), "license", "evidence.*")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Return the ``key``, best ``license``, its ``containment`` and all ``matches`` for each row of ``docs``.

    Matches come from :func:`find_license_matches` and are ranked by containment, then shared shingles, then name.
    Related licenses have nearly identical wording, so a text may match several; the one it actually states ranks
    first. Unmatched documents get a null license and an empty list, and empty input returns no rows. Each row is
    matched on its own text, even if its key is null or duplicated.
    """
    join_key = struct(
        as_column(key).alias("key"),
        xxhash64(as_column(text).cast("string")).alias("text_hash"),
    )
    keyed_df = docs.select(join_key.alias("identity"), as_column(text).alias("text"))
    matches_df = find_license_matches(keyed_df, templates, key="identity", **options)
    match = struct("license", "containment", "n_shared").alias("match")
    ranked = sort_array(
        collect_list(struct(-col("containment"), -col("n_shared"), match))
    )
    joined_df = lookup(
        keyed_df.drop("text"),
        matches_df.groupBy("identity").agg(ranked["match"].alias("all")),
        ["identity"],
    )
    best_match = get("all", 0)
    return joined_df.select(
        col("identity.key").alias(key),
        best_match["license"].alias("license"),
        best_match["containment"].alias("containment"),
        coalesce("all", array()).alias("matches"),
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column, *, hashed: bool = False) -> Column:
    """Return the shingles of a word array as strings or hashes, or null if it is shorter than one shingle."""

    def build_shingle(start: Column) -> Column:
        parts = [words[start + i] for i in range(SHINGLE_WORDS)]
        return xxhash64(*parts) if hashed else concat_ws(" ", *parts)

    last_start = F.size(words) - SHINGLE_WORDS
    return when(last_start >= 0, transform(sequence(lit(0), last_start), build_shingle))


def _explode_windows(tokenized_df: DataFrame, step: int) -> DataFrame:
    """Explode ``words`` into windows with a ``start`` and shingle hashes, padding short ones with their last hash."""
    hashed_df = tokenized_df.withColumn("hashes", _shingles(col("words"), hashed=True))
    size = array_size("hashes")
    last_start = greatest(size - WINDOW_SHINGLES + step - 1, lit(0))
    starts = when(size > 0, sequence(lit(0), last_start, lit(step)))
    shingle_cols = {
        name: col("hashes")[least(col("start") + i, size - 1)]
        for i, name in enumerate(_WINDOW_COLUMNS)
    }
    return (
        hashed_df.withColumn("start", explode(starts))
        .withColumns(shingle_cols)
        .drop("hashes")
    )


def _explode_bands(num_bands: Column) -> Column:
    return explode(sequence(lit(0), num_bands - 1))


def _min_hash(row: int) -> Column:
    """Return the MinHash of a window's shingles for the given row of its band."""
    seed = col("band").cast("bigint") * MAX_BAND_ROWS + row
    return least(*[xxhash64(col(name).bitwiseXOR(seed)) for name in _WINDOW_COLUMNS])


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    min_containment: float,
    probability: float,
) -> tuple[DataFrame, int]:
    """Return a DataFrame of each template's words, shingles and banding parameters, and the maximum band count."""
    raw_df = create_literal_df(spark, templates, "license string, text string")
    tokenized_df = raw_df.select("license", _words(col("text")).alias("words"))
    rows, max_bands = [], 1
    for name, words, shingles in tokenized_df.withColumn(
        "shingles", array_distinct(_shingles(col("words")))
    ).collect():
        if not shingles:
            raise ValueError(
                f"a template of {name} has fewer than {SHINGLE_WORDS} words"
            )
        banding = Banding.for_template(len(shingles), min_containment, probability)
        max_span = math.ceil(len(words) / min_containment) + WINDOW_SHINGLES
        rows.append(
            (
                len(rows),
                name,
                words,
                shingles,
                max_span,
                banding.needed,
                banding.overlap,
                banding.rows,
                banding.bands,
            )
        )
        max_bands = max(max_bands, banding.bands)
    schema = """
        template int, license string, words array<string>, shingles array<string>,
        reach int, needed int, overlap int, rows int, bands int
    """
    return create_literal_df(spark, rows, schema), max_bands


def _build_band_index(templates_df: DataFrame) -> DataFrame:
    """Build the LSH index, with one row per template, window and band."""
    bands_df = _explode_windows(templates_df, step=1).withColumn(
        "band", _explode_bands(col("bands"))
    )
    signature = [
        _min_hash(row).alias(f"min_hash_{row}") for row in range(MAX_BAND_ROWS)
    ]
    return bands_df.select(
        "template",
        "reach",
        "overlap",
        "rows",
        array(*_WINDOW_COLUMNS).alias("window"),
        *signature,
    )


def _is_band_match() -> Column:
    """Build the join condition: a window matches an index entry on every band row and has the required overlap.

    The first band row is the join key, so the others are computed only for the few windows that match on it.
    """
    other_rows_match = [
        (col("rows") <= row) | (_min_hash(row) == col(f"min_hash_{row}"))
        for row in range(1, MAX_BAND_ROWS)
    ]
    overlap = sum(
        array_contains("window", col(name)).cast("int") for name in _WINDOW_COLUMNS
    )
    return (
        (_min_hash(0) == col("min_hash_0"))
        & all_of(other_rows_match)
        & (overlap >= col("overlap"))
    )
