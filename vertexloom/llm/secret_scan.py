"""Secret scanning with built-in functions: known formats and high-entropy strings."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexloom.session import read_table

ASSIGNED = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
LEAST_ASSIGNED, LEAST_ACCESS_KEY = 6, 20

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "entropy"]

# Candidate strings for the entropy test, and per character class the pattern
# that a whole candidate matches and the least entropy (bits a character) of a
# window that counts as random.  The first class that matches holds.
CANDIDATE = r"[A-Za-z0-9+/_=-]{24,}"
WINDOW = 24
CLASSES = [
    (r"^[0-9]+$", math.inf),
    (r"^[0-9a-fA-F]+$", 3.0),
    (r"^[a-zA-Z]+$", 4.15),
    (r"^.*$", 3.8),
]
# Strings that look random and are no secrets: placeholders, runs of the
# alphabet and slash-separated paths of plain words.  Each comes with the pattern
# of what is still tested in such a string, as a secret can be joined to it: all
# but the words that hold a placeholder, and letters too many for a plain word.
# Repeated groups are possessive: others need a stack frame for each repetition.
PLACEHOLDER = r"(?i:example|placeholder|changeme|your_|0123456789|abcdefgh)"
ALLOWED = [
    (r"^/?(?:[a-zA-Z_-]{2,}+/)++[a-zA-Z_-]*+$", r"[a-zA-Z]{24,}"),
    (PLACEHOLDER, rf"(?:[/=_-]|(?<![A-Za-z0-9+])(?![A-Za-z0-9+]*{PLACEHOLDER})[A-Za-z0-9+]++)++"),
]


def found(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as (start, kind's place, end, match).

    Offsets are code points.  Cutting the text at the matches leaves the gaps
    between them, so starts are running sums of the lengths of both.
    """
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), pair["match"].alias("match")
        )
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    none = F.from_json(F.lit("[]"), "array<struct<start:int,kind:int,end:int,match:string>>")
    pairs = F.filter(
        F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda pair: pair["match"].isNotNull()
    )
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])


def random_part(candidate: Column, least: Column) -> Column:
    """First and last character (from 0) of the windows whose entropy is at least ``least``.

    The window slides over the string one character at a time.  With n of W
    characters equal to c, its entropy is log2(W) - sum(n * log2(n)) / W over
    all c; that sum is updated for the character that leaves and the one that
    enters, each counted among the characters that stay.  ``first`` is -1 if no
    window counts.
    """
    # A lambda's argument is computed once; any other expression, at every step.
    given = F.array(F.struct(F.transform(F.split(candidate, ""), F.ascii).alias("codes"), least.alias("least")))
    return F.get(F.transform(given, lambda x: _random_part(x["codes"], x["least"])), F.lit(0))


def _random_part(codes: Column, least: Column) -> Column:
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])

    def step(state: Column, at: Column) -> Column:
        stay = F.slice(codes, F.greatest(at - (WINDOW - 1), F.lit(0)) + 1, F.least(at, F.lit(WINDOW - 1)))

        def staying(code: Column) -> Column:
            return F.size(stay) - F.size(F.array_remove(stay, code))

        leaves, enters = staying(F.get(codes, at - WINDOW)), staying(F.get(codes, at))
        without = F.when(at >= WINDOW, state["sum"] + F.get(weight, leaves) - F.get(weight, leaves + 1)).otherwise(state["sum"])
        return F.struct(
            (without + F.get(weight, enters + 1) - F.get(weight, enters)).alias("sum"),
            state["first"].alias("first"),
            state["last"].alias("last"),
        )

    def marked(state: Column, at: Column) -> Column:
        high = (at >= WINDOW - 1) & (math.log2(WINDOW) - state["sum"] / WINDOW >= least)
        return F.struct(
            state["sum"].alias("sum"),
            F.when(high & (state["first"] < 0), at - (WINDOW - 1)).otherwise(state["first"]).alias("first"),
            F.when(high, at).otherwise(state["last"]).alias("last"),
        )

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("first"), F.lit(-1).alias("last"))
    return F.aggregate(
        F.sequence(F.lit(0), F.size(codes) - 1),
        start,
        # The sum is needed three times, so it is handed on as a lambda's argument.
        lambda state, at: F.get(F.transform(F.array(step(state, at)), lambda new: marked(new, at)), F.lit(0)),
        lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")),
    )


def random_strings(text: Column) -> Column:
    """Spans of kind ``entropy``: the random-looking part of each candidate string."""

    def tested(span: Column) -> Column:
        def parts(pattern: str) -> Column:
            return F.transform(
                found(span["match"], pattern, "entropy"),
                lambda part: F.struct(
                    (span["start"] + part["start"]).alias("start"),
                    part["kind"].alias("kind"),
                    (span["start"] + part["end"]).alias("end"),
                    part["match"].alias("match"),
                ),
            )

        return reduce(
            lambda rest, case: F.when(span["match"].rlike(case[0]), parts(case[1])).otherwise(rest),
            reversed(ALLOWED),
            F.array(span),
        )

    candidates = F.flatten(F.transform(found(text, CANDIDATE, "entropy"), tested))

    def measured(span: Column) -> Column:
        least = reduce(
            lambda rest, case: F.when(span["match"].rlike(case[0]), case[1]).otherwise(rest),
            reversed(CLASSES),
            F.lit(math.inf),
        )
        return F.struct(span.alias("span"), random_part(span["match"], least).alias("part"))

    high = F.filter(F.transform(candidates, measured), lambda m: m["part"]["first"] >= 0)
    return F.transform(
        high,
        lambda m: F.struct(
            (m["span"]["start"] + m["part"]["first"]).alias("start"),
            m["span"]["kind"].alias("kind"),
            (m["span"]["start"] + m["part"]["last"] + 1).alias("end"),
            m["span"]["match"].alias("match"),
        ),
    )


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base`` and ``secrets``, arrays of (start, kind, end, match) spans.

    ``base`` holds the known formats: values assigned to a password-like name,
    access keys and long lower-case hexadecimal strings.  ``secrets`` adds
    random-looking strings found by their entropy.  A null text has no spans.
    Repeated rows are each scanned; an empty table gives no rows.
    Columns named ``base`` or ``secrets`` are replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    assigned = F.filter(
        found(text, ASSIGNED, "assign"),
        lambda span: F.length(F.regexp_extract(span["match"], ASSIGNED, 2)) >= LEAST_ASSIGNED,
    )
    access = F.filter(found(text, ACCESS_KEY, "access"), lambda s: F.length(s["match"]) >= LEAST_ACCESS_KEY)
    base = F.concat(assigned, access, found(text, HEX, "hex"))
    return docs.withColumns({"base": base, "secrets": random_strings(text)}).withColumn(
        "secrets", F.concat("base", "secrets")
    )


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``.

    Overlapping spans are masked once.  Texts without secrets, null ones
    included, and all other columns stay as they are.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    scanned = scan_secrets(docs.select(row.alias("row"), F.col(f"`{text_col}`").alias("text")))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.concat(state["text"], before, F.lit(mask)))
            .otherwise(state["text"])
            .alias("text"),
        )

    clean = F.aggregate(
        F.array_sort("secrets"),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        step,
        lambda state: F.concat(state["text"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))),
    )
    text = F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))
    return scanned.select(
        *[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by known format, a digest of those spans, all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kinds = F.transform("base", lambda s: s["kind"])

    def count(kind: str) -> Column:
        wanted = KINDS.index(kind)
        return F.size(F.filter(kinds, lambda k: k == wanted)).cast("long").alias(f"n_{kind}")

    return scan_secrets(docs).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
