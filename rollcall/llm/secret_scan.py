"""Incremental secret scanning, deduplicated by content hash.

Every version of every file is addressed by the SHA-256 of its text. A ledger records which rule
versions have been run on each blob, along with their findings. A scan runs only the (blob, rule
version) pairs missing from the ledger, and joins the findings back to every location of the blob.
Only built-in SQL functions are used, and the ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from rollcall.functions.names import get_exact_columns, make_unique_column_name
from rollcall.llm.columns import bind, prefix_scan, text_or_empty
from rollcall.operators.skew import HotKeys, salted_join
from rollcall.session import (
    intermediate_scope,
    materialize,
    shuffle_cleanup_scope,
    scratch_folder,
)
from rollcall.sources.table import Table

MASK = "[SECRET]"

_FINDINGS_SCHEMA = "array<struct<rule: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret, defined by Java regexes without capturing groups.

    ``lead`` matches the prefix before the ``secret`` and is excluded from its span. Matches are
    leftmost and non-overlapping; secrets shorter than ``min_length`` are dropped after matching.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of only the fields that affect what the rule matches."""
        definition = json.dumps([self.lead, self.secret, self.min_length])
        return hashlib.sha256(definition.encode()).hexdigest()[:16]

    def spans(self, text: Column) -> Column:
        """Return secret spans as end-exclusive code point offsets, or null if nothing matches."""
        pattern = f"(?:{self.lead})({self.secret})"
        matches, secrets = (
            regexp_extract_all(text, lit(pattern), group) for group in (0, 1)
        )

        def compute_end_deltas(all_matches: Column) -> Column:
            gaps = F.slice(split(text, pattern), 1, size(all_matches))
            return zip_with(
                gaps, all_matches, lambda gap, match: length(gap) + length(match)
            )

        def build_span(end: Column, secret: Column) -> Column:
            start = end - length(secret)
            rule = lit(self.version).alias("rule")
            return struct(rule, start.alias("start"), end.alias("end"))

        ends = prefix_scan(bind(matches, compute_end_deltas), lambda a, b: a + b)
        spans = zip_with(ends, secrets, build_span)
        valid_spans = F.filter(
            spans, lambda span: span.end - span.start >= self.min_length
        )
        return when(text.rlike(pattern), valid_spans)


# Credential assignments, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        secret=r"[A-Za-z0-9+/_.=-]+",
        min_length=8,
    ),
    SecretRule("access", secret=r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", secret=r"[0-9a-f]{32,}"),
)

_KEY_LABEL_PATTERN = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# Matches up to the next BEGIN or END line, including headers and escaped line breaks. Stopping
# there keeps matching linear.
_KEY_BODY_PATTERN = r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+"
# Matches the body of a key that was truncated before its END line.
_TRUNCATED_KEY_PATTERN = (
    r"(?:(?:Proc-Type|DEK-Info): [\w,-]++|[A-Za-z0-9+/=]++|[\r\n]|\\[rn])*+"
)

# The published formats of PEM keys, JSON web tokens, service tokens and HTTP credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        secret=f"-----BEGIN {_KEY_LABEL_PATTERN}(?:{_KEY_BODY_PATTERN}-----END {_KEY_LABEL_PATTERN}|{_TRUNCATED_KEY_PATTERN})",
    ),
    SecretRule(
        "web_token", secret=r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"
    ),
    SecretRule(
        "service_token",
        secret=r"(?:gh[pousr]_|github_pat_|xox[abprs]-|sk_live_)[\w-]{20,}+",
    ),
    SecretRule("bearer", lead=r"Bearer\x20+", secret=r"[\w.~+/=-]+", min_length=20),
    # Neither pattern can match past the slashes of the next URL, so matching stays linear.
    SecretRule("url_password", lead=r"://[^\s:/@]++:", secret=r"[^\s/@]{3,}+(?=@)"),
)


def blob_id() -> Column:
    """Return the SHA-256 content hash of ``text``, treating null as an empty string."""
    return unhex(sha2(text_or_empty(), 256))


class SecretScanStore:
    """A ledger of completed scans, stored at ``path`` or in a new shared scratch folder.

    Each scan appends its rows in a single commit, so an interrupted scan is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        rules: Sequence[SecretRule] = RULES,
    ):
        self.spark = spark
        self.rules = tuple(rules)
        self.table = Table(spark, path or scratch_folder(spark))

    def scan(self, versions: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keys``, ``blob_id`` and ``findings`` of each row in ``versions``.

        ``keys`` identify the location of a ``text``, such as a path and a revision; they may be
        null or duplicated. ``findings`` lists ``kind``, ``start`` and ``end``, sorted by start and
        then rule order. It is empty for a text without secrets, and covers only the current rules.
        """
        return self._scan_places(versions, keys).select(
            "place.*", "blob_id", "findings"
        )

    def redact(self, documents: DataFrame, mask: str = MASK) -> DataFrame:
        """Replace each run of overlapping secrets with ``mask``, keeping all rows and columns."""
        flagged = (
            self._scan_places(documents, ["doc_id"])
            .where(size("findings") > 0)
            .distinct()
        )
        location_column, blob_column, findings_column = (
            make_unique_column_name(documents, name) for name in flagged.columns
        )
        # Materialise so Spark knows the findings' size and avoids shuffling text when they are few.
        flagged = materialize(
            flagged.toDF(location_column, blob_column, findings_column), lasting=True
        )
        keyed = documents.withColumns(
            {location_column: struct("doc_id"), blob_column: blob_id()}
        )
        joined = keyed.join(flagged, [location_column, blob_column], "left")
        spans = col(findings_column)
        text = col("text")
        redacted = when(spans.isNull(), text).otherwise(_mask_spans(text, spans, mask))
        return joined.withColumn("text", redacted).select(*get_exact_columns(documents))

    def _scan_places(self, versions: DataFrame, keys: Sequence[str]) -> DataFrame:
        texts = versions.select(
            struct(*keys).alias("place"),
            blob_id().alias("blob_id"),
            text_or_empty().alias("text"),
        )
        blob_locations = materialize(texts.drop("text"), lasting=True)
        with intermediate_scope(self.spark), shuffle_cleanup_scope(self.spark):
            # Materialise so Spark knows the size and avoids shuffling text when few blobs are new.
            pending = materialize(self._pending(blob_locations))
            if not (self.table.exists and pending.isEmpty()):
                self.table.append(
                    self._run_rules(texts.join(pending, ["place", "blob_id"]))
                )
        joined = salted_join(
            blob_locations,
            self._findings(),
            "blob_id",
            hot=HotKeys.of(blob_locations, "blob_id"),
        )
        empty_array = array().cast(joined.schema["findings"].dataType)
        return joined.select(
            "place", "blob_id", coalesce("findings", empty_array).alias("findings")
        )

    def _pending(self, blob_locations: DataFrame) -> DataFrame:
        """Return each blob that still has ``rules`` to run, with one ``place`` to read it from."""
        blobs = blob_locations.groupBy("blob_id").agg(F.min("place").alias("place"))
        required_rules = array(
            *map(lit, dict.fromkeys(rule.version for rule in self.rules))
        )
        if not self.table.exists:
            return blobs.withColumn("rules", required_rules)
        applied_rules = self.table.read().groupBy("blob_id")
        applied_rules = applied_rules.agg(flatten(collect_list("rules")).alias("met"))
        missing_rules = coalesce(
            array_except(required_rules, col("met")), required_rules
        ).alias("rules")
        pending = blobs.join(applied_rules, "blob_id", "left").select(
            "blob_id", "place", missing_rules
        )
        return pending.where(size("rules") > 0)

    def _run_rules(self, blobs: DataFrame) -> DataFrame:
        rules_by_version = {rule.version: rule for rule in self.rules}
        spans = [
            when(array_contains("rules", version), rule.spans(col("text")))
            for version, rule in rules_by_version.items()
        ]
        findings = flatten(array_compact(array(*spans))).cast(_FINDINGS_SCHEMA)
        return blobs.select("blob_id", "rules", findings.alias("found")).distinct()

    def _findings(self) -> DataFrame:
        """Return the current rules' findings for each blob that has any."""
        rules = array(
            *(
                struct(
                    lit(rule.version).alias("version"),
                    lit(rank).alias("rank"),
                    lit(rule.kind).alias("kind"),
                )
                for rank, rule in enumerate(self.rules)
            )
        )
        spans = self.table.read().select("blob_id", inline("found"))
        spans_with_rules = spans.select(
            "*", inline(F.filter(rules, lambda r: r.version == col("rule")))
        )
        sorted_spans = sort_array(collect_list(struct("start", "rank", "kind", "end")))
        findings = transform(
            sorted_spans,
            lambda span: struct(*(span[n].alias(n) for n in ("kind", "start", "end"))),
        )
        return spans_with_rules.groupBy("blob_id").agg(findings.alias("findings"))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace spans of the text with ``mask``. Spans must be sorted by start and may overlap."""

    def build_masked_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(inputs.characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(inputs.reach, i - 1), lit(0))
            is_new_run = (i == 0) | (span.start > previous_end)
            return when(
                is_new_run, concat(slice_text(previous_end, span.start), lit(mask))
            )

        suffix = slice_text(element_at(inputs.reach, -1), size(inputs.characters))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    # Slicing a character array is O(slice length), whereas substring also scans all preceding text.
    characters = split(text, "").alias("characters")
    return bind(
        struct(characters, prefix_scan(spans.end, greatest).alias("reach")),
        build_masked_text,
    )
