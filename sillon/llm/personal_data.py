"""PII detection by bootstrapping from seeds (after Agichtein and Gravano, 2000), implemented in pure Spark SQL.

Addresses and numbers that pass validation are the seeds. The words immediately before or after an identifier form
lexical patterns, and patterns and identifiers form a bipartite graph. Each iteration scores the patterns by the known
identifiers they match. The other identifiers matched by high-confidence patterns join the known set, and can support
more patterns in the next iteration. Finally, every mention of a known identifier is tagged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillon.llm.frames import (
    StepMaterializer,
    document_id,
    unique_column_name,
    materialize_result,
    look_up,
)
from sillon.llm.identifiers import (
    CANDIDATE,
    PII_KINDS,
    mask_spans,
    matches,
    may_contain_pii,
)
from sillon.operators.keyed import attach

# A phrase is at most two words from a 64-character context, so the broadcast stays within tens of megabytes.
MAX_BROADCAST_PHRASES = 500_000

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, iteration: int, confidence: double>>"
_ROW_KEYS = ["doc_id", "version"]
_PATTERN_KEYS = ["side", "phrase"]


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting a pattern.

    A pattern must match at least ``min_support`` known identifiers of one kind. The fraction of its phrase's
    occurrences in the corpus that are adjacent to an identifier must be at least ``min_specificity``, which excludes
    stop words such as "the" and "and". Its confidence is that kind's share of the total weight of its identifiers,
    where each unknown identifier has weight ``unknown_weight`` and 1 is added to the total as a prior. The confidence
    must be at least ``min_confidence``.
    """

    iterations: int = 3
    min_support: int = 3
    min_specificity: float = 0.2
    min_confidence: float = 0.5
    unknown_weight: float = 0.25


def find_personal_data(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add ``pii_spans``, each with ``kind``, ``start``, exclusive ``end`` (in code points), ``iteration`` and ``confidence``.

    Validated email addresses, IP addresses, card numbers and phone numbers have iteration 0 and come first, sorted by
    kind in that order and then by start. The remaining spans follow, sorted by start, and never overlap a validated
    one. Iteration 1 tags additional mentions of validated values and of the optional ``seeds`` (``value``, ``kind``),
    such as known customer numbers; later iterations tag identifiers discovered by patterns. Ties between kinds are
    broken in favor of the one that sorts last alphabetically.

    Null and empty texts have no spans, and texts are never truncated. Ids may be null or duplicated; duplicate texts
    do not increase a pattern's support. Empty input yields an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    text_hash = F.xxhash64("text")
    texts = docs.select(
        document_id().alias("doc_id"), text_hash.alias("version"), text.alias("text")
    )
    with StepMaterializer(docs.sparkSession) as steps:
        mentions = steps.keep(_extract_mentions(texts))
        known = _bootstrap_identifiers(
            _build_pattern_graph(texts, mentions, settings, steps),
            _build_seeds(mentions, seeds),
            settings,
            steps,
        )
        spans = materialize_result(_collect_spans(mentions, known))

    # Compute the join key up front so the text column can be pruned from the join if the caller does not need it.
    join_key = F.col(key_name := unique_column_name(docs, "_version"))
    joined, matched = look_up(
        docs.withColumn(key_name, text_hash),
        spans,
        doc_id=document_id(),
        version=join_key,
    )
    return joined.withColumn(
        "pii_spans", F.coalesce(matched["spans"], F.array().cast(_SPANS_SCHEMA))
    ).drop(matched, join_key)


def redact_personal_data(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Replace each span detected by :func:`find_personal_data` with a placeholder for its kind, such as ``<email>``.

    Overlapping spans are merged so that both are fully redacted. Texts without spans, including null texts, and all
    other columns are returned unchanged.
    """
    annotated = find_personal_data(
        docs.select("doc_id", "text", F.struct("*").alias("row")), settings, seeds
    )
    redacted = F.col("row").withField(
        "text", mask_spans(F.col("text"), F.col("pii_spans"))
    )
    return annotated.select(redacted.alias("row")).select("row.*")


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return validated matches and the candidates that do not overlap one, with duplicate rows counted in ``copies``."""
    all_matches = F.concat(
        *(matches(F.col("text"), kind) for kind in (*PII_KINDS, CANDIDATE))
    )
    mentions = texts.where(may_contain_pii(F.col("text"))).select(
        *_ROW_KEYS, F.inline(all_matches)
    )
    mentions = mentions.groupBy(*mentions.columns).agg(F.count("*").alias("copies"))

    is_validated = F.col("kind") != CANDIDATE
    doc_window = Window.partitionBy(*_ROW_KEYS)
    max_prev_end = F.max(F.when(is_validated, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(F.when(is_validated, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (max_prev_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    return (
        mentions.withColumn("stays", is_validated | ~overlaps)
        .where("stays")
        .drop("stays")
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _build_pattern_graph(
    texts: DataFrame,
    mentions: DataFrame,
    settings: BootstrapConfig,
    steps: StepMaterializer,
) -> DataFrame:
    """Return the distinct (pattern, ``value``) edges for patterns that are sufficiently frequent and specific."""

    def build_pattern(side: str, *words: Column) -> Column:
        phrase = (
            words[0] if len(words) == 1 else F.concat(words[0], F.lit(" "), words[1])
        )
        return F.struct(F.lit(side).alias("side"), phrase.alias("phrase"))

    contexts = mentions.withColumns(
        {
            "before": F.reverse(_extract_words(F.col("before"))),
            "after": _extract_words(F.col("after")),
        }
    )
    patterns = F.array(
        build_pattern("before", F.get("before", 0)),
        build_pattern("before", F.get("before", 1), F.get("before", 0)),
        build_pattern("after", F.get("after", 0), F.get("after", 1)),
    )
    occurrences = contexts.select("value", "copies", F.inline(patterns)).where(
        F.isnotnull("phrase")
    )
    edges = steps.keep(
        occurrences.groupBy(*_PATTERN_KEYS, "value").agg(
            F.sum("copies").alias("filled")
        )
    )
    pattern_stats = edges.groupBy(*_PATTERN_KEYS).agg(
        F.count("*").alias("values"), F.sum("filled").alias("filled")
    )
    frequent = steps.keep(pattern_stats.where(F.col("values") > settings.min_support))

    with_counts = frequent.join(
        _count_phrase_occurrences(texts, frequent.select("phrase")), "phrase"
    )
    specific = with_counts.where(
        F.col("filled") >= settings.min_specificity * F.col("count")
    ).select(*_PATTERN_KEYS, "values")
    return steps.keep(attach(edges.drop("filled"), specific, _PATTERN_KEYS, "inner"))


def _count_phrase_occurrences(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the corpus-wide ``count`` of each unigram or bigram ``phrase``."""
    words = texts.select(_extract_words(F.col("text")).alias("word"))
    next_words = F.slice("word", 2, F.size("word")).alias("following")
    word_pairs = words.select(F.inline(F.arrays_zip("word", next_words)))
    ngrams = word_pairs.select(
        F.explode(F.array("word", F.concat("word", F.lit(" "), "following"))).alias(
            "phrase"
        )
    )
    if phrases.count() <= MAX_BROADCAST_PHRASES:
        return (
            ngrams.join(F.broadcast(phrases), "phrase", "semi")
            .groupBy("phrase")
            .count()
        )
    return ngrams.groupBy("phrase").count()


def _build_seeds(mentions: DataFrame, user_seeds: DataFrame | None) -> DataFrame:
    seeds = mentions.where(F.col("kind") != CANDIDATE).select("value", "kind")
    if user_seeds is not None:
        seeds = seeds.union(
            user_seeds.select(
                F.col("value").cast("string"), F.col("kind").cast("string")
            ).dropna()
        )
    seed_cols = {"iteration": F.lit(1), "confidence": F.lit(1.0)}
    return (
        seeds.groupBy("value").agg(F.max("kind").alias("kind")).withColumns(seed_cols)
    )


def _bootstrap_identifiers(
    graph: DataFrame,
    seeds: DataFrame,
    settings: BootstrapConfig,
    steps: StepMaterializer,
) -> DataFrame:
    """Expand the seeds and return each known ``value`` with its ``kind``, ``confidence`` and discovery ``iteration``."""
    known = steps.keep(seeds)
    for iteration in range(settings.iterations):
        votes = attach(graph, known, ["value"], "inner").groupBy(
            *_PATTERN_KEYS, "values", "kind"
        )
        # Decimal sums are independent of row order, which keeps scores deterministic across task retries.
        weight = F.sum(F.col("confidence").cast("decimal(10, 9)")).alias("weight")
        votes = votes.agg(F.count("*").alias("support"), weight)
        pattern_window = Window.partitionBy(*_PATTERN_KEYS)
        n_unknown = F.col("values") - F.sum("support").over(pattern_window)
        confidence = F.col("weight") / (
            F.sum("weight").over(pattern_window)
            + settings.unknown_weight * n_unknown
            + 1.0
        )
        accepted = votes.withColumn("confidence", confidence).where(
            (F.col("support") >= settings.min_support)
            & (F.col("confidence") >= settings.min_confidence)
        )

        predictions = attach(
            graph,
            accepted.select(*_PATTERN_KEYS, "kind", "confidence"),
            _PATTERN_KEYS,
            "inner",
        )
        top_predictions = predictions.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("claim")
        )
        discovered = top_predictions.join(known, "value", "anti").select(
            "value", "claim.*", F.lit(iteration + 2).alias("iteration")
        )
        if (discovered := steps.keep(discovered)).isEmpty():
            break
        known = known.unionByName(discovered)
    return known


def _collect_spans(mentions: DataFrame, known: DataFrame) -> DataFrame:
    is_validated = F.col("kind") != CANDIDATE
    validated = mentions.where(is_validated).withColumns(
        {"iteration": F.lit(0), "confidence": F.lit(1.0)}
    )
    inferred = attach(
        mentions.where(~is_validated).drop("kind"), known, ["value"], "inner"
    )
    kind_order = F.when(
        F.col("iteration") == 0, F.array_position(F.lit(list(PII_KINDS)), F.col("kind"))
    ).otherwise(len(PII_KINDS) + 1)
    span = F.struct("kind", "start", "end", "iteration", "confidence").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct(kind_order, "start", span)))[
        "span"
    ]
    return (
        validated.unionByName(inferred)
        .groupBy(*_ROW_KEYS)
        .agg(sorted_spans.alias("spans"))
    )
