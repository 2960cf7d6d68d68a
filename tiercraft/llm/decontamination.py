"""Find benchmark passages in documents with a prefix-filtered set similarity join (Xiao et al., 2008) in Spark SQL.

A *passage* is a word n-gram of a benchmark item, or the whole item. A document window of the same length matches the
passage if it contains enough of the passage's shingles. With the shingles sorted by ascending corpus frequency, any
matching window must contain one of the first few, the *prefix*. Only prefixes are joined, so common phrases generate
no candidates. Length and positional filters prune the candidates, and the rest are verified by comparing shingle text
rather than hashes.

Document texts are scanned once and never shuffled. The scan keeps only shingles that may occur in the benchmark, which
is sufficient for both frequency counting and window verification.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercraft.llm.frames import (
    prepare_corpus,
    join_skewed,
    skew_aware_lookup,
    salted_join,
    text_or_empty,
)
from tiercraft.storage import Scratch, materialize

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Maximum number of 64-bit slots (one per row) in the Bloom filter of benchmark shingles, regardless of benchmark size.
_SCREEN_SLOTS = 1 << 20
_BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class ContainmentConfig:
    """Matching criteria for benchmark contamination.

    Each sequence of ``window`` consecutive words in an item is a passage. The whole item is one passage if it is
    shorter than that or if ``window`` is None. A document window must contain at least ``percent`` percent of a
    passage's distinct shingles. At 100 their order must also match, so only verbatim copies count. A passage shorter
    than ``shingle_words`` is treated as a single shingle.
    """

    window: int | None = 10
    percent: int = 100
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or (self.window is not None and self.window < 1)
        ):
            raise ValueError(
                "Windows and shingles need at least one word, and percent must lie from 1 to 100"
            )

    @property
    def verbatim(self) -> bool:
        """Whether only exact copies of a passage count."""
        return self.percent == 100


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Check every document for overlap with benchmark ``items``, which have ``item_id`` and ``text`` columns.

    Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased. Returns one row per document:
    ``doc_id``, ``n_words``, the contaminated word ``spans`` (zero-based, end exclusive), their total word count
    ``n_hit``, the sorted ``item_ids`` of leaked items, and ``share``, the highest containment score of any match.

    Null and empty texts have no words and match nothing. Long texts are not truncated. Frequency ties are broken by
    shingle text, which does not affect the result. Duplicate rows count once, and texts with the same ``item_id`` all
    belong to that item. Items with a null ID contribute to ``spans`` but not to ``item_ids``. With an empty benchmark,
    every document is reported as clean.
    """
    with Scratch() as scratch:
        item_passages = scratch.store(_extract_passages(items, containment.window))
        passages = scratch.store(
            _shingle_passages(
                item_passages.select("passage", "words").distinct(), containment
            )
        )
        widths, max_offset = passages.agg(
            F.collect_set("width"), F.max(F.size("shingles")) - 1
        ).first()
        widths = sorted(widths) or [containment.shingle_words]

        scanned = scratch.store(
            _scan(prepare_corpus(docs), widths, _build_bloom_filter(passages))
        )
        occurrences = scanned.where("passed").drop("passed")
        frequencies = scratch.store(
            occurrences.groupBy("shingle").agg(F.count("*").alias("n_uses"))
        )
        prefixes = scratch.store(_build_prefix_index(passages, frequencies, scratch))
        doc_shingles = _with_neighbours(
            skew_aware_lookup(occurrences, frequencies, "shingle", "n_uses"),
            max_offset or 0,
        )
        windows = _generate_candidate_windows(
            _filter_by_length_and_position(
                _skew_safe_join(doc_shingles, prefixes, "shingle", scratch)
            ),
            containment,
        )
        leaks = scratch.store(_verified(windows, passages, containment, scratch))

        leaked_passages = leaks.select("doc_id", "passage").distinct()
        leaked_passages = join_skewed(
            leaked_passages,
            item_passages.select("passage", "item_id"),
            "passage",
            scratch,
        )
        items_by_doc = leaked_passages.groupBy("doc_id").agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids")
        )
        doc_lengths = scanned.where(
            (F.col("width") == widths[0]) & (F.col("position") == 0)
        )
        result = doc_lengths.join(
            _merge_leak_spans(leaks).join(items_by_doc, "doc_id"), "doc_id", "left"
        ).select(
            "doc_id",
            F.col("n_words").cast("long"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.zeroifnull("share").alias("share"),
        )
        return materialize(result)


def _words() -> Column:
    normalized = F.translate(
        text_or_empty(),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "").alias("words")


def _word_ngrams(length: Column) -> Column:
    """Return the space-joined n-grams of ``words``, or null if there are fewer than ``length`` words."""
    starts = F.when(
        F.size("words") >= length, F.sequence(F.lit(1), F.size("words") - length + 1)
    )
    return F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, length), " ")
    )


def _extract_passages(items: DataFrame, window: int | None) -> DataFrame:
    """Split items into passages, returning the ``words`` of each and its SHA-256 digest as ``passage``."""
    tokenized = items.select("item_id", _words()).where(F.size("words") > 0)
    ngrams = tokenized.select(
        "item_id",
        F.explode(_word_ngrams(F.least(F.size("words"), F.lit(window)))).alias("run"),
    ).distinct()
    return ngrams.select(
        "item_id",
        F.unhex(F.sha2("run", 256)).alias("passage"),
        F.split("run", " ").alias("words"),
    )


def _shingle_passages(passages: DataFrame, containment: ContainmentConfig) -> DataFrame:
    """Compute each passage's ``shingles`` of ``width`` words, their distinct count and the minimum overlap to match."""
    return (
        passages.withColumn(
            "width", F.least(F.size("words"), F.lit(containment.shingle_words))
        )
        .select(
            "passage",
            "width",
            F.size("words").alias("length"),
            _word_ngrams(F.col("width")).alias("shingles"),
        )
        .withColumn("size", F.size(F.array_distinct("shingles")))
        .withColumn("needed", F.expr(f"(size * {containment.percent}L + 99) DIV 100"))
    )


def _bloom_slot_and_bits() -> tuple[Column, Column]:
    """Return the Bloom filter slot for ``shingle`` and the mask of its three bits within that slot."""
    bits = " | ".join(
        f"shiftleft(1L, int(xxhash64(shingle) >> {shift} & 63))"
        for shift in (40, 46, 52)
    )
    return F.pmod(F.xxhash64("shingle"), F.lit(_SCREEN_SLOTS)), F.expr(bits)


def _build_bloom_filter(passages: DataFrame) -> DataFrame:
    shingles, (slot, bits) = (
        passages.select(F.explode("shingles").alias("shingle")),
        _bloom_slot_and_bits(),
    )
    return shingles.groupBy(slot.alias("slot")).agg(F.bit_or(bits).alias("set_bits"))


def _scan(texts: DataFrame, widths: list[int], bloom_filter: DataFrame) -> DataFrame:
    """Return shingles that pass the Bloom filter. Position 0 is always kept to record every document's length."""
    # Zip shifted arrays instead of using a lambda, so the scan supports codegen and exploded rows omit the full text.
    shifted = (
        F.slice("words", i + 1, F.col("n_words")).alias(f"word_{i}")
        for i in range(max(widths))
    )
    shingle_words = (
        F.when(F.col("width") > i, F.col(f"run.word_{i}")) for i in range(max(widths))
    )
    shingles = (
        texts.select("doc_id", _words())
        .withColumn("n_words", F.size("words"))
        .select(
            "doc_id",
            "n_words",
            F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "run"),
        )
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumns(
            {
                "shingle": F.concat_ws(" ", *shingle_words),
                "position": F.zeroifnull("position"),
            }
        )
    )
    slot, bits = _bloom_slot_and_bits()
    is_set = F.isnotnull("set_bits") & (
        F.col("set_bits").bitwiseOR(bits) == F.col("set_bits")
    )
    return (
        shingles.join(F.broadcast(bloom_filter), slot == F.col("slot"), "left")
        .withColumn("passed", is_set & F.expr("position + width <= n_words"))
        .where("passed OR position = 0")
        .selectExpr(
            "doc_id",
            "n_words",
            "width",
            "position",
            "IF(passed, shingle, NULL) AS shingle",
            "passed",
        )
    )


def _skew_safe_join(
    rows: DataFrame, lookup: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Join skewed rows to a materialized, possibly wide table: broadcast it if small in bytes, otherwise salt."""
    n_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if n_bytes <= _BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), key)
    return salted_join(scratch.store(rows), lookup, key, scratch)


def _build_prefix_index(
    passages: DataFrame, frequencies: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each passage's rarest shingles with their first ``offset``. A matching window must contain at least one.

    Shingles are ranked by descending frequency, so those absent from the corpus need no row.
    """
    shingles = passages.select(
        "passage",
        "length",
        "needed",
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    shingles = shingles.groupBy("passage", "length", "needed", "shingle").agg(
        F.min("offset").alias("offset")
    )
    rank = F.row_number().over(
        Window.partitionBy("passage").orderBy(F.desc("n_uses"), "shingle")
    )
    ranked = _skew_safe_join(shingles, frequencies, "shingle", scratch).withColumn(
        "rank", rank
    )
    return ranked.where("rank >= needed").drop("rank", "n_uses")


def _with_neighbours(occurrences: DataFrame, max_offset: int) -> DataFrame:
    """Add ``neighbours``: the Bloom-filtered shingles within ``max_offset`` positions of each row, in text order."""
    window_spec = (
        Window.partitionBy("doc_id", "width")
        .orderBy("position")
        .rangeBetween(-max_offset, max_offset)
    )
    return occurrences.withColumn(
        "neighbours",
        F.collect_list(F.struct("position", "shingle", "n_uses")).over(window_spec),
    )


def _filter_by_length_and_position(candidates: DataFrame) -> DataFrame:
    """Prune candidates with the length and positional filters.

    The document must be long enough to reach the minimum overlap. Also, if a shingle is the rarest one shared by a
    window and a passage, the whole overlap must come from neighbours that are at least as frequent.
    """
    is_long_enough = F.col("n_words") - F.col("width") + 1 >= F.col("needed")
    max_overlap = F.size(
        F.filter("neighbours", lambda neighbour: neighbour.n_uses >= F.col("n_uses"))
    )
    return candidates.where(is_long_enough & (max_overlap >= F.col("needed")))


def _generate_candidate_windows(
    candidates: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    """Generate each candidate window once per passage, with its Bloom-filtered shingles in ``holds``."""
    position = F.col("position")
    span = F.col("length") - F.col("width")
    if containment.verbatim:
        first = last = position - F.col("offset")
    else:
        prev_position = F.lag("position").over(
            Window.partitionBy("doc_id", "width", "passage").orderBy("position")
        )
        first = F.greatest(position - span, prev_position + 1)
        last = position
    max_start = F.greatest(F.col("n_words") - F.col("length"), F.lit(0))
    window_shingles = F.filter(
        "neighbours",
        lambda x: x.position.between(F.col("start"), F.col("start") + span),
    )
    return (
        candidates.withColumns(
            {"first": F.greatest(first, F.lit(0)), "last": F.least(last, max_start)}
        )
        .where("first <= last")
        .withColumn("start", F.explode(F.sequence("first", "last")))
        .select("doc_id", "passage", window_shingles.alias("holds"))
    )


def _verified(
    windows: DataFrame,
    passages: DataFrame,
    containment: ContainmentConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return the windows that match their passage, trimmed to the span from the first to the last matching word."""
    n_shared = F.size(F.array_intersect("holds.shingle", "shingles"))
    is_match = n_shared >= F.col("needed")
    if containment.verbatim:
        is_match &= F.col("holds.shingle") == F.col("shingles")
    shared_positions = F.filter(
        "holds", lambda x: F.array_contains("shingles", x.shingle)
    )["position"]
    return (
        _skew_safe_join(windows, passages, "passage", scratch)
        .where(is_match)
        .select(
            "doc_id",
            "passage",
            F.array_min(shared_positions).alias("start"),
            (F.array_max(shared_positions) + F.col("width")).alias("end"),
            (n_shared / F.col("size")).alias("share"),
        )
    )


def _merge_leak_spans(leaks: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent leak spans within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        leaks.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span_no", F.count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "span_no")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max("share").alias("share"),
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.max("share").alias("share"),
        )
    )
