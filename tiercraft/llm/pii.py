"""Detect PII with fixed rules, then bootstrap more entities from the context of those matches, all in Spark SQL.

Email addresses, IP addresses, card numbers and phone numbers that pass validation are the seed entities. The one or
two words before a mention, each with any trailing ":" or "=", are its lexical patterns. Patterns and the strings that
follow them form a bipartite graph, which is scored iteratively: a pattern's confidence is the mean credibility of what
follows it, over all its occurrences in the deduplicated texts, and a string's credibility comes from the trusted
patterns that precede it. This discovers identifiers that no rule covers, such as customer numbers and handles, which
then support further patterns in the next round. A mention without a trusted pattern is flagged only if most mentions
of the same string follow one.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercraft.llm.frames import (
    prepare_corpus,
    is_small,
    join_skewed,
    filter_by_doc_ids,
    skew_aware_lookup,
)
from tiercraft.storage import Scratch, materialize

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"
KINDS = (*SEED_KINDS, DISCOVERED_KIND)

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs of letters or
# digits. An identifier is a token of six or more characters that contains a digit, "@" or "_".
_REGEX_BY_KIND = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    DISCOVERED_KIND: r"(?<![\p{L}\w@.+-])(?=[A-Za-z.+-]*+[0-9@_])[\w@+][\w@.+-]{4,}\w",
}
# A text can only match a kind if it contains one of these characters.
_PREFILTER_CHARS = {
    "email": "@",
    "ip": "0123456789",
    "card": "0123456789",
    "phone": "+",
    DISCOVERED_KIND: "0123456789@_",
}
# The separator distinguishes a label, such as "From:" or "user=", from the same word in prose.
_CONTEXT_WORD = r"""\p{L}++(?:["'\h]*+[:=])?"""
# Search this many characters before a match for context words, then fall back to all text since the previous match.
_CONTEXT_CHARS = 64


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration settings for learning trusted patterns.

    A trusted pattern must precede at least ``min_support`` distinct known strings, and the mean credibility of what
    follows it must reach ``min_confidence``. A discovered string's credibility is scaled by ``decay`` to limit semantic
    drift. Iteration stops when a round adds no pattern, or after ``rounds`` rounds if set.
    """

    rounds: int | None = None
    min_support: int = 3
    min_confidence: float = 0.5
    decay: float = 0.9


@dataclass(frozen=True)
class PiiFindings:
    """Detection results: the PII ``spans`` per ``doc_id``, and the trusted ``patterns`` for review."""

    spans: DataFrame
    patterns: DataFrame


def detect_pii(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> PiiFindings:
    """Detect each document's PII ``spans``, each with a ``kind``, ``start``, ``end`` and ``confidence``.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start, then in ``KINDS``
    order. Matches are leftmost and non-overlapping per kind; a match that fails validation is dropped and not retried.
    A discovered span never overlaps or replaces a seed. Null and empty texts have no spans, long texts are searched in
    full, and duplicate rows count as one document. Identical texts count once as evidence for or against a pattern.
    """
    texts = prepare_corpus(docs)
    with Scratch() as scratch:
        mentions = scratch.store(_extract_mentions(texts))
        deduped_ids = scratch.store(
            texts.groupBy(F.sha2("text", 256))
            .agg(F.min("doc_id").alias("doc_id"))
            .select("doc_id")
        )
        deduped_inputs = filter_by_doc_ids(texts, deduped_ids), filter_by_doc_ids(
            mentions, deduped_ids
        )
        graph = scratch.store(
            _build_pattern_graph(*deduped_inputs, config.min_support, scratch)
        )
        patterns = _learn_trusted_patterns(graph, config, scratch)
        credibility_df = _score_credibility(graph, patterns, config, scratch)
        candidates = scratch.store(
            join_skewed(mentions.where("NOT seed"), credibility_df, "instance", scratch)
        )
        seeds = mentions.where("seed").withColumn("confidence", F.lit(1.0))
        detections = seeds.unionByName(
            _filter_confident_mentions(
                candidates, deduped_ids, patterns, config, scratch
            )[seeds.columns]
        )
        spans = F.sort_array(
            F.collect_list(F.struct("start", "kind_no", "end", "confidence"))
        ).alias("spans")
        spans_by_doc = materialize(detections.groupBy("doc_id").agg(spans))
        patterns = materialize(patterns)

    def format_span(span: Column) -> Column:
        kind = F.get(F.lit(list(KINDS)), span.kind_no).alias("kind")
        return F.struct(
            kind, *(span[name].alias(name) for name in ("start", "end", "confidence"))
        )

    spans = F.coalesce(F.transform("spans", format_span), F.array()).alias("spans")
    return PiiFindings(
        texts.select("doc_id")
        .join(spans_by_doc, "doc_id", "left")
        .select("doc_id", spans),
        patterns,
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract valid seeds and the identifiers that do not overlap them, with their offsets and context patterns."""
    matches = texts.select(
        "doc_id",
        F.posexplode(F.array(*map(_extract_matches, KINDS))).alias(
            "kind_no", "matches"
        ),
    )
    matches = matches.select(
        "doc_id", "kind_no", F.posexplode("matches").alias("no", "match")
    )
    gap = F.col("match.gap")
    value = F.col("match.value")
    # The first context word may be truncated, so three are needed to guarantee two complete words.
    matches = matches.where(value.isNotNull()).withColumn(
        "near", _context_words(F.right(gap, F.lit(_CONTEXT_CHARS)))
    )
    context = F.when(F.size("near") > 2, F.col("near")).otherwise(_context_words(gap))
    match_features = matches.select(
        "doc_id",
        "kind_no",
        "no",
        F.length(value).alias("length"),
        (F.length(gap) + F.length(value)).alias("advance"),
        F.unhex(F.md5(F.lower(value))).alias("instance"),
        _is_valid_match(F.col("kind_no"), value).alias("seed"),
        _context_patterns(
            F.try_element_at(context, F.lit(-2)), F.try_element_at(context, F.lit(-1))
        ).alias("patterns"),
    )
    end = F.sum("advance").over(Window.partitionBy("doc_id", "kind_no").orderBy("no"))
    match_spans = (
        match_features.repartition("doc_id")
        .withColumn("end", end)
        .withColumn("start", F.expr("end - length"))
    )
    doc_window = Window.partitionBy("doc_id")
    is_seed = F.col("seed")
    no_overlap = F.coalesce(
        F.max(F.when(is_seed, F.col("end"))).over(doc_window.orderBy("start"))
        <= F.col("start"),
        F.lit(True),
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    no_overlap &= F.coalesce(next_seed_start >= F.col("end"), F.lit(True))
    candidates = match_spans.where(
        is_seed | (F.col("kind_no") == KINDS.index(DISCOVERED_KIND))
    ).withColumn("clear", no_overlap)
    return candidates.where("seed OR clear").select(
        "doc_id", "kind_no", "start", "end", "instance", "seed", "patterns"
    )


def _extract_matches(kind: str) -> Column:
    """Pair each regex match with the text since the previous match, used to derive its offset and context."""
    text, regex = F.col("text"), _REGEX_BY_KIND[kind]
    pairs = F.arrays_zip(
        F.split(text, regex).alias("gap"),
        F.regexp_extract_all(text, F.lit(regex), 0).alias("value"),
    )
    return F.when(text.rlike(f"[{_PREFILTER_CHARS[kind]}]"), pairs)


def _is_valid_match(kind_no: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    reversed_digits = F.transform(
        F.split(F.reverse(digits), ""), lambda digit: digit.try_cast("int")
    )
    luhn_terms = F.transform(
        reversed_digits,
        lambda d, i: F.when((i % 2 == 0) | (d == 9), d).otherwise(2 * d % 9),
    )
    passes_luhn = (
        F.aggregate(luhn_terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    )
    checks = {
        "email": F.lit(True),
        "ip": F.forall(
            F.split(value, r"\."),
            lambda octet: octet.rlike("^0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$"),
        ),
        "card": F.length(digits).between(12, 19) & passes_luhn,
        "phone": F.length(digits).between(9, 15),
    }
    return F.coalesce(
        *(
            F.when(kind_no == KINDS.index(kind), check)
            for kind, check in checks.items()
        ),
        F.lit(False),
    )


def _context_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_CONTEXT_WORD), 0)


def _context_patterns(second_last: Column, last: Column) -> Column:
    return F.array(last, F.concat(second_last, F.lit(" "), last))


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, min_support: int, scratch: Scratch
) -> DataFrame:
    """Build one edge per pattern and string, weighted by the ``share`` of pattern occurrences preceding that string."""
    pattern_mentions = mentions.select(
        "instance", "seed", F.explode("patterns").alias("pattern")
    ).where("pattern IS NOT NULL")
    edges = pattern_mentions.groupBy("pattern", "instance").agg(
        F.count("*").alias("n"), F.max("seed").alias("seed")
    )
    pattern_stats = edges.groupBy("pattern").agg(
        F.count("*").alias("instances"), F.sum("n").alias("uses")
    )
    candidates = scratch.store(
        pattern_stats.where(F.col("instances") >= min_support).select("pattern", "uses")
    )

    words = texts.select(_context_words(F.col("text")).alias("last"))
    bigrams = words.select(
        F.inline(
            F.arrays_zip(
                F.array_prepend("last", F.lit(None)).alias("second_last"), "last"
            )
        )
    )
    corpus_patterns = bigrams.select(
        F.explode(_context_patterns(F.col("second_last"), F.col("last"))).alias(
            "pattern"
        )
    )
    if is_small(candidates):
        counts = (
            corpus_patterns.join(F.broadcast(candidates), "pattern")
            .groupBy("pattern", "uses")
            .count()
        )
    else:
        counts = corpus_patterns.groupBy("pattern").count().join(candidates, "pattern")
    occurrences = scratch.store(
        counts.select("pattern", F.greatest("count", "uses").alias("occurrences"))
    )
    edges_with_counts = skew_aware_lookup(edges, occurrences, "pattern", "occurrences")
    return edges_with_counts.select(
        "pattern",
        "instance",
        "seed",
        (F.col("n") / (F.col("occurrences") + 1)).alias("share"),
    )


def _learn_trusted_patterns(
    graph: DataFrame, config: BootstrapConfig, scratch: Scratch
) -> DataFrame:
    """Return ``pattern``, ``support`` and ``confidence`` once a round adds no pattern or the round limit is reached."""
    known_edges = graph.where("seed").withColumn("credibility", F.lit(1.0))
    n_trusted = 0
    for round_no in count(1):
        confidence = F.round(F.sum(F.col("share") * F.col("credibility")), 9).alias(
            "confidence"
        )
        pattern_scores = known_edges.groupBy("pattern").agg(
            F.count("*").alias("support"), confidence
        )
        is_trusted = (F.col("support") >= config.min_support) & (
            F.col("confidence") >= config.min_confidence
        )
        patterns = scratch.store(pattern_scores.where(is_trusted))
        n_previous = n_trusted
        n_trusted = patterns.count()
        if n_trusted == n_previous or (
            config.rounds is not None and round_no >= config.rounds
        ):
            return patterns
        known_edges = _filter_known_mentions(
            graph, _score_credibility(graph, patterns, config, scratch), scratch
        )


def _filter_confident_mentions(
    mentions: DataFrame,
    deduped_ids: DataFrame,
    patterns: DataFrame,
    config: BootstrapConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return the mentions of credible strings to flag as PII, with their ``confidence``.

    A mention that follows a trusted pattern gets the string's credibility. For other mentions, credibility is scaled by
    the fraction of the string's mentions in the deduplicated texts that follow one, and must reach ``min_confidence``.
    """
    contexts = mentions.select(
        "doc_id", "start", F.explode(F.array_compact("patterns")).alias("pattern")
    )
    trusted_matches = (
        join_skewed(contexts, patterns, "pattern", scratch)
        .selectExpr("doc_id", "start", "1D AS cued")
        .distinct()
    )
    mentions = scratch.store(
        mentions.join(trusted_matches, ["doc_id", "start"], "left")
    )
    match_rates = (
        filter_by_doc_ids(mentions, deduped_ids)
        .groupBy("instance")
        .agg(F.avg(F.zeroifnull("cued")).alias("share"))
    )
    scored_df = join_skewed(mentions, scratch.store(match_rates), "instance", scratch)
    scored_df = scored_df.withColumn(
        "confidence", F.col("credibility") * F.coalesce("cued", "share")
    )
    return scored_df.where(
        F.isnotnull("cued") | (F.col("confidence") >= config.min_confidence)
    )


def _filter_known_mentions(
    mentions: DataFrame, credibility_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return mentions of seeds and credible strings with their ``credibility``, which is 1 for seeds."""
    discovered_df = join_skewed(
        mentions.where("NOT seed"), credibility_df, "instance", scratch
    )
    return (
        mentions.where("seed")
        .withColumn("credibility", F.lit(1.0))
        .unionByName(discovered_df)
    )


def _score_credibility(
    graph: DataFrame, patterns: DataFrame, config: BootstrapConfig, scratch: Scratch
) -> DataFrame:
    """Score each string that follows trusted patterns as the noisy-OR of their confidences, scaled by ``decay``."""
    credibility = F.round(
        config.decay * (1 - F.product(1 - F.col("confidence"))), 9
    ).alias("credibility")
    return scratch.store(
        join_skewed(graph, patterns, "pattern", scratch)
        .groupBy("instance")
        .agg(credibility)
    )
