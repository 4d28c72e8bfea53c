"""Detect and redact credentials, including multi-part ones whose components are not sensitive in isolation.

A credential has up to three components: an identifier, a secret and an endpoint. Strong rules are reported wherever
they match. Weak matches, such as a short password or a host name, are reported only when a complementary component
occurs anywhere in the same scope: a paragraph or a config section.

Offsets are zero-based code point positions with exclusive ends. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinemart.llm.columns import document_key, let, text_or_empty
from dinemart.operators.joins import join_lookup
from dinemart.session import materialise

MASK = "<redacted>"

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class CredentialRule(NamedTuple):
    """A detection rule for one kind of credential component.

    The pattern's only capture group is the span and must end the match. Spans shorter than ``shortest`` are dropped.
    """

    kind: str
    role: str
    pattern: str
    shortest: int = 1


_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_VALUE = r"""([^\s"',;&<>]++)"""
_BASE64 = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64}*?[{char_range}])" for char_range in ("0-9", "A-Z", "a-z")
)
_ACCOUNT = "(?i:user(?:_?name)?|login|uid|(?:client|account|key|app)_?(?:s?id|name))"
_HOST = r"([A-Za-z0-9][\w.-]*+(?::\d++)?)"

STRONG_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        shortest=12,
    ),
    CredentialRule("access", IDENTIFIER, "(AKIA[A-Z0-9]{14,})"),
    CredentialRule("hex", SECRET, "([0-9a-f]{16,})"),
)
WEAK_RULES = (
    CredentialRule(
        "password",
        SECRET,
        rf"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key){_ASSIGNMENT}{_VALUE}",
        shortest=4,
    ),
    CredentialRule("url_password", SECRET, r"://[^\s/:@]*+:([^\s/@]++)(?=@)"),
    CredentialRule(
        "opaque_key",
        SECRET,
        rf"({_BASE64}(?<!{_BASE64}{{2}})(?={_BASE64}{{23}}){_MIXED_CHARS_LOOKAHEAD}{_BASE64}++={{0,2}})",
    ),
    CredentialRule("account", IDENTIFIER, f"{_ACCOUNT}{_ASSIGNMENT}{_VALUE}"),
    CredentialRule("url_user", IDENTIFIER, r"://([^\s/:@]++)(?=:[^\s/@]++@)"),
    CredentialRule("session_access", IDENTIFIER, r"\b(ASIA[A-Z0-9]{16})\b"),
    CredentialRule("url_host", ENDPOINT, rf"://(?:[^\s/@]*+@)?{_HOST}"),
    CredentialRule(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT}{_HOST}(?!://)",
    ),
    CredentialRule("socket", ENDPOINT, r"\b((?:\d{1,3}\.){3}\d{1,3}:\d{2,5})\b"),
)
RULES = STRONG_RULES + WEAK_RULES

# A scope ends at a blank line, before a [section] header, and at a --- separator.
_SCOPE_END = CredentialRule(
    "scope_end", "none", r"(\n)(?=[\x20\t\r]*+\n|\[[^\]\n]++\]|---)"
)
_TEXT_CHUNK_SIZE = 1024


def find_secrets(docs: DataFrame, max_distance: int | None = None) -> DataFrame:
    """Return the ``doc_id`` and the credential ``spans`` found in the full ``text`` of each row of ``docs``.

    Spans are ordered by start, then by position in ``RULES``, and may overlap. Each has a ``kind``, ``role``,
    ``start``, ``end`` and ``weak`` flag. ``partner_kind`` and ``partner_start`` identify the nearest complementary
    match in the same scope, with ties going to the earlier one. Only a strong span may have no partner. Partners may
    be any distance apart unless ``max_distance`` sets a limit in code points. A span covers only the value;
    ``match_start`` is the start of the full match, such as the name to which the value is assigned.

    A null or empty text has no spans. Rows with null or duplicate ids are each scanned on their own text. Other
    columns are ignored. Only offsets are shuffled, never texts.
    """
    keys = docs.select(document_key().alias("key"))
    joined = join_lookup(
        keys,
        _find_secret_spans(docs.filter(_has_secret_candidate()), max_distance),
        "key",
        "left",
    )
    spans = F.transform("spans", lambda span: span.dropFields("kind_no", "clear_from"))
    return joined.select("key.doc_id", F.coalesce(spans, F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    max_distance: int | None = None,
    mask: str = MASK,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each group of overlapping credential spans in ``text`` with ``mask``.

    All rows are kept, including duplicates. Null texts and other columns are unchanged, except that ``length_column``,
    if present, is set to the new length of each redacted text. Documents without a candidate secret pass straight
    through, so most of the corpus is never shuffled.
    """
    candidate_docs = materialise(docs.filter(_has_secret_candidate()))
    keyed = candidate_docs.select(
        F.struct("*").alias("row"), document_key().alias("key")
    )
    joined = join_lookup(
        keyed, _find_secret_spans(candidate_docs, max_distance), "key", "left"
    )
    row, spans = F.col("row"), F.col("spans")
    masked = joined.select(
        row,
        F.when(spans.isNotNull(), _mask_spans(row["text"], spans, mask)).alias(
            "masked"
        ),
    )
    redacted_row = row.withField("text", F.coalesce("masked", row["text"]))
    if length_column in docs.columns:
        redacted_row = redacted_row.withField(
            length_column, F.coalesce(F.length("masked"), row[length_column])
        )
    return docs.filter(~_has_secret_candidate()).union(
        masked.select(redacted_row.alias("row")).select("row.*")
    )


def _has_secret_candidate() -> Column:
    """Check whether the text matches a strong rule or a secret rule. Without either, no span can be reported."""
    prefilter_rules = (
        rule for rule in RULES if rule in STRONG_RULES or rule.role == SECRET
    )
    return reduce(
        or_, (text_or_empty().rlike(rule.pattern) for rule in prefilter_rules)
    )


def _find_secret_spans(docs: DataFrame, max_distance: int | None) -> DataFrame:
    """Collect the ``spans`` of each document ``key`` that has any. ``clear_from`` is the max end of preceding spans."""
    findings = _with_nearest_complement(
        materialise(_find_candidates(docs)), max_distance
    ).filter(~F.col("weak") | F.col("partner").isNotNull())
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "kind_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings = _drop_nested_matches(findings).withColumn(
        "clear_from", F.max("end").over(preceding_window)
    )
    partner_cols = "partner.partner_kind", "partner.partner_start"
    span = F.struct(
        "start",
        "kind_no",
        "kind",
        "role",
        "end",
        "weak",
        *partner_cols,
        "match_start",
        "clear_from",
    )
    return findings.groupBy("key").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return every candidate match with its offsets and ``scope``."""
    matches = F.concat(
        *(
            _match_rule(rule, rule_index)
            for rule_index, rule in enumerate((*RULES, _SCOPE_END))
        )
    )
    exploded = (
        docs.select(document_key().alias("key"), "text")
        .select("key", F.inline(matches))
        .distinct()
    )
    end = F.sum("step").over(Window.partitionBy("key", "kind_no").orderBy("match_no"))
    with_offsets = (
        exploded.repartition("key")
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
    )
    doc_window = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind_no")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_scope_end = F.col("kind") == _SCOPE_END.kind
    scoped = with_offsets.filter(F.col("length") >= F.col("shortest")).withColumns(
        {
            "scope": F.count(F.when(is_scope_end, 1)).over(preceding_window),
            "weak": F.col("kind_no") >= len(STRONG_RULES),
            "match_start": F.col("end") - F.col("match_length"),
        }
    )
    offset_cols = "match_start", "start", "end"
    return scoped.filter(~is_scope_end).select(
        "key", "scope", "kind_no", "kind", "role", "weak", *offset_cols
    )


def _drop_nested_matches(findings: DataFrame) -> DataFrame:
    """Drop weak matches contained in a reported match with the same role.

    This must run after partners are assigned, because either of the two may be the one that gets a partner.
    """
    role_window = Window.partitionBy("key", "role").orderBy(
        "start", F.desc("end"), "kind_no"
    )
    max_preceding_end = F.max("end").over(
        role_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = findings.withColumn(
        "inside", F.coalesce(max_preceding_end, F.lit(0)) >= F.col("end")
    )
    return flagged.filter(~(F.col("weak") & F.col("inside"))).drop("inside")


def _match_rule(rule: CredentialRule, rule_index: int) -> Column:
    """Return a rule's leftmost matches, each with its span ``length`` and the ``step`` from the previous end to its own."""
    text = text_or_empty()
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, 1).alias("span"),
    )

    def to_match_struct(segment: Column, match_index: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("kind_no"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.role).alias("role"),
            F.lit(rule.shortest).alias("shortest"),
            match_index.alias("match_no"),
            (F.length(segment.gap) + F.length(segment.match)).alias("step"),
            F.length(segment.span).alias("length"),
            F.length(segment.match).alias("match_length"),
        )

    matches = F.transform(
        F.filter(segments, lambda segment: segment.match.isNotNull()), to_match_struct
    )
    return F.when(text.rlike(rule.pattern), matches).otherwise(F.array())


def _with_nearest_complement(
    candidates: DataFrame, max_distance: int | None
) -> DataFrame:
    """Add the nearest complementary match as ``partner``: a secret pairs with an identifier or an endpoint.

    This is a sweep-line interval join over each scope's sorted span boundaries, with one pass in each direction: a
    start is matched to the previous end, and an end to the next start. Pairs are never enumerated, so even a text
    full of credentials costs only a sort.
    """
    start = F.col("start")
    end = F.col("end")
    is_start = F.col("opens")
    is_secret = F.col("role") == SECRET
    boundaries = candidates.repartition("key").withColumn(
        "opens", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    boundaries = boundaries.withColumn("offset", F.when(is_start, start).otherwise(end))
    # Negate ends so the minimum is the nearest in either direction, and an end and a later start sum to their distance.
    signed_offset = F.when(is_start, start).otherwise(-end)
    partner_candidate = F.struct(
        signed_offset.alias("place"),
        start.alias("partner_start"),
        "weak",
        -end,
        "kind_no",
        F.col("kind").alias("partner_kind"),
    )

    def find_nearest(is_eligible: Column, *order_by: Column) -> Column:
        preceding_window = (
            Window.partitionBy("key", "scope")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        secret, complement = (
            F.min(F.when(is_eligible & has_role, partner_candidate)).over(
                preceding_window
            )
            for has_role in (is_secret, ~is_secret)
        )
        return F.when(is_secret, complement).otherwise(secret)

    before = find_nearest(~is_start, F.asc("offset"), is_start.asc())
    after = find_nearest(is_start, F.desc("offset"), is_start.desc())
    with_nearest = boundaries.withColumn(
        "other", F.when(is_start, before).otherwise(after)
    )
    nearest = F.col("other")
    distance = signed_offset + nearest.place
    has_partner = (
        nearest.isNotNull() if max_distance is None else distance <= max_distance
    )
    partner = F.when(has_partner, nearest.withField("place", distance))
    return with_nearest.groupBy(*candidates.columns).agg(
        F.min(partner).alias("partner")
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Concatenate the text outside the spans, using ``mask`` as the separator.

    Substrings are taken from fixed-size chunks, because seeking to an offset scans a string from its start.
    """

    def extract_gaps(chunks: Column) -> Column:
        def extract_gap_before(span: Column) -> Column:
            start = F.coalesce(span.clear_from, F.lit(0))
            length = span.start - start
            gap_chunks = F.slice(
                chunks,
                (start / _TEXT_CHUNK_SIZE).cast("int") + 1,
                (length / _TEXT_CHUNK_SIZE).cast("int") + 2,
            )
            return F.substring(
                F.array_join(gap_chunks, ""),
                (start % _TEXT_CHUNK_SIZE + 1).cast("int"),
                length.cast("int"),
            )

        leading_spans = F.filter(
            spans,
            lambda span: span.clear_from.isNull() | (span.start > span.clear_from),
        )
        return F.transform(leading_spans, extract_gap_before)

    suffix = F.substr(text, F.array_max(spans.end).cast("int") + 1)
    return F.concat_ws(
        mask,
        let(
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_TEXT_CHUNK_SIZE}}}"), 0),
            extract_gaps,
        ),
        suffix,
    )
