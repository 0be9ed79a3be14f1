"""Information-theoretic PII sanitisation (after Sánchez and Batet, 2016), using only DataFrame functions.

Masking an identifier is not enough if it can be inferred from its context. Each identifier ``e`` is a
protected entity with information content ``IC(e) = -log P(e)``, of which a term ``t`` reveals
``PMI(e; t) = log(P(e, t) / (P(e) P(t)))``. Probabilities are relative document frequencies, and
``P(e, t)`` counts documents where the two co-occur within a context window. The *disclosure* score is
``PMI / IC``; a score of 1 means the term occurs only near that entity.

A term whose disclosure reaches the threshold is generalised to its stem (its first letters) in every
document that mentions the entity. If the stem also reaches the threshold, the term is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    format_string,
    greatest,
    inline,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    some,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from tripmart.llm.corpus import keyed_texts, checkpoint, checkpoint_with_row_ids
from tripmart.llm.identifiers import IDENTIFIER_TYPES, has_identifier, mentions
from tripmart.llm.offsets import cut, let, find_match_spans, replace_spans, widened
from tripmart.operators.joins import broadcast_if_small

GENERALISED, REMOVED = "generalised", "removed"
STEM_LETTERS = 2
# Forms (terms and stems) are prefiltered by their hash modulo this number, which bounds the broadcast size.
FILTER_CELLS = 2**19

_TERM_PATTERN = rf"\p{{L}}{{{STEM_LETTERS + 1},}}+"
_BOUNDARY_WORDS_PATTERN = r"\A\p{L}++|\p{L}++\z"
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def sanitise(
    docs: DataFrame, threshold: float = 0.9, context_chars: int = 100
) -> DataFrame:
    """Mask identifiers, and generalise or remove the terms that disclose them.

    Terms are case-insensitive runs of three or more letters outside identifiers. A term co-occurs with an
    identifier if it lies within ``context_chars`` of it. A pair must co-occur in at least two distinct texts;
    otherwise every rare word in a text would appear to be correlated with that text's identifiers.

    Returns one row per input row: ``doc_id``, ``spans`` (``kind``, ``start``, ``end``; code points, end exclusive;
    sorted by start, then in ``IDENTIFIER_TYPES`` order) and the sanitised ``text``. Identifiers become
    placeholders such as ``[email]``, generalised terms become ``ab*`` and removed terms become ``[removed]``.

    Text without identifiers is unchanged, and null text is treated as empty. Each row is counted and sanitised
    separately and in full, regardless of ``doc_id``. Overlapping identifiers are all reported and masked.
    Other columns are ignored, and empty input yields empty output.
    """
    if context_chars < 1:
        raise ValueError(f"context_chars must be positive, not {context_chars}")
    corpus = keyed_texts(docs)
    has_pii = has_identifier(col("text"))
    pii_docs = checkpoint_with_row_ids(
        corpus.filter(has_pii).withColumn("mentions", mentions(col("text")))
    )
    risky_forms = checkpoint(
        _disclosure_scores(corpus, pii_docs, context_chars).filter(
            col("disclosure") >= threshold
        )
    )
    term_edits = _term_replacements(pii_docs, _risky_terms(risky_forms))

    def mask(mention: Column) -> Column:
        return mention.withField(
            "replacement", format_string("[%s]", mention["kind"])
        ).dropFields("entity")

    edits = sort_array(
        concat(transform("mentions", mask), coalesce("term_edits", array()))
    )
    with_edits = pii_docs.join(term_edits.hint("merge"), "row", "left").withColumn(
        "edits", edits
    )
    spans = transform(
        "edits", lambda edit: struct(edit["kind"], edit["start"], edit["end"])
    )
    text = replace_spans(col("text"), col("edits"), lambda edit, _: edit["replacement"])
    sanitised_df = with_edits.select(
        "doc_id", spans.cast(_SPANS_TYPE).alias("spans"), text.alias("text")
    )
    return sanitised_df.union(
        corpus.filter(~has_pii).select("doc_id", array().cast(_SPANS_TYPE), "text")
    )


def _stem(term: Column) -> Column:
    return concat(substring(term, 1, STEM_LETTERS), lit("*"))


def _terms_and_stems(text: Column) -> Column:
    """Return the distinct lowercase terms in a text, followed by their distinct stems."""
    terms = array_distinct(
        transform(
            regexp_extract_all(text, lit(_TERM_PATTERN), 0), lambda term: lower(term)
        )
    )
    return let(
        terms, lambda values: concat(values, array_distinct(transform(values, _stem)))
    )


def _mask_mentions() -> Column:
    """Replace the ``mentions`` in ``text`` with spaces, preserving all offsets."""
    return replace_spans(
        col("text"), col("mentions"), lambda _, length: repeat(lit(" "), length)
    )


def _disclosure_scores(
    corpus: DataFrame, pii_docs: DataFrame, context_chars: int
) -> DataFrame:
    """Compute ``disclosure`` for each (``entity``, ``form``) pair that co-occurs in at least two distinct texts."""
    pairs = checkpoint(_count_cooccurrences(pii_docs, context_chars))
    entity_counts = (
        _explode_entities(pii_docs)
        .groupBy("entity")
        .agg(count("*").alias("with_entity"))
    )
    pair_stats = pairs.join(
        broadcast_if_small(checkpoint(entity_counts.filter("with_entity > 1"))),
        "entity",
    )
    pair_stats = pair_stats.join(
        broadcast_if_small(checkpoint(_document_frequencies(corpus, pairs))), "form"
    )

    information_content = log(lit(float(corpus.count())) / col("with_entity"))
    pmi = information_content + log(col("together") / col("with_form"))
    return pair_stats.select(
        "entity", "form", try_divide(pmi, information_content).alias("disclosure")
    )


def _explode_entities(pii_docs: DataFrame) -> DataFrame:
    return pii_docs.select(
        "row", explode(array_distinct("mentions.entity")).alias("entity")
    )


def _count_cooccurrences(pii_docs: DataFrame, context_chars: int) -> DataFrame:
    """Count the documents where each ``entity`` and ``form`` co-occur, dropping pairs with only one distinct text."""

    def extract_pairs(padded_text: Column) -> Column:
        def extract_mention_pairs(mention: Column) -> Column:
            # Include one extra code point at each end to detect words that cross the window boundary.
            start = greatest(mention["start"] - context_chars, lit(0))
            end = mention["end"] + context_chars + 2
            context = regexp_replace(
                cut(padded_text, start, end), _BOUNDARY_WORDS_PATTERN, ""
            )
            return transform(
                _terms_and_stems(context),
                lambda form: concat_ws(" ", mention["entity"], form),
            )

        # Encode each pair as a string, because array_distinct takes quadratic time on structs.
        return array_distinct(flatten(transform("mentions", extract_mention_pairs)))

    pairs = let(widened(concat(lit(" "), _mask_mentions(), lit(" "))), extract_pairs)
    has_distinct_texts = (F.min("text_key") != F.max("text_key")).alias("varied")
    return (
        pii_docs.select("text_key", explode(pairs).alias("pair"))
        .groupBy("pair")
        .agg(count("*").alias("together"), has_distinct_texts)
        .filter("varied")
        .selectExpr(
            "split_part(pair, ' ', 1) AS entity",
            "split_part(pair, ' ', 2) AS form",
            "together",
        )
    )


def _document_frequencies(corpus: DataFrame, target_forms: DataFrame) -> DataFrame:
    """Count the corpus documents containing each target ``form``. Hash collisions may let other forms through."""
    bucket = pmod(F.hash("form"), lit(FILTER_CELLS)).alias("cell")
    forms = corpus.select(explode(_terms_and_stems(col("text"))).alias("form")).select(
        "form", bucket
    )
    candidates = forms.join(
        broadcast(target_forms.select(bucket).distinct()), "cell", "left_semi"
    )
    return candidates.groupBy("form").agg(count("*").alias("with_form"))


def _risky_terms(risky_forms: DataFrame) -> DataFrame:
    """Return each ``term`` that discloses an ``entity``, with ``stem_reveals`` set if its stem does too."""
    is_stem = col("form").endswith("*")
    terms = risky_forms.filter(~is_stem).select(
        "entity", col("form").alias("term"), _stem(col("form")).alias("form")
    )
    stems = risky_forms.filter(is_stem).select(
        "entity", "form", lit(True).alias("stem_reveals")
    )
    return checkpoint(
        terms.join(broadcast_if_small(stems), ["entity", "form"], "left").drop("form")
    )


def _term_replacements(pii_docs: DataFrame, risky_terms: DataFrame) -> DataFrame:
    """Build the ``term_edits`` for each ``row``: replacements for terms that disclose an entity it mentions."""
    at_risk_entities = broadcast_if_small(
        checkpoint(risky_terms.select("entity").distinct())
    )
    at_risk_rows = broadcast_if_small(
        checkpoint(_explode_entities(pii_docs).join(at_risk_entities, "entity"))
    )
    terms = pii_docs.join(at_risk_rows, "row", "left_semi").select(
        "row", inline(find_match_spans(_mask_mentions(), _TERM_PATTERN))
    )
    flagged_terms = (
        terms.select("row", "start", "end", lower("value").alias("term"))
        .join(broadcast_if_small(risky_terms), "term")
        .join(at_risk_rows, ["row", "entity"], "left_semi")
        .groupBy("row", "start", "end", "term")
        .agg(some("stem_reveals").alias("stem_reveals"))
    )
    edit = struct(
        "start",
        lit(len(IDENTIFIER_TYPES)).alias("rank"),
        "end",
        when(col("stem_reveals"), REMOVED).otherwise(GENERALISED).alias("kind"),
        when(col("stem_reveals"), f"[{REMOVED}]")
        .otherwise(_stem(col("term")))
        .alias("replacement"),
    )
    return flagged_terms.groupBy("row").agg(collect_list(edit).alias("term_edits"))
