"""Find and mask personal data with regular expressions, checksums and context words.

Everything here is a column expression.  For each kind of data a pattern
proposes spans, a check confirms them (Luhn for cards, the remainder modulo 97
for bank accounts, digit counts, number ranges), and words just before a span
raise its score.  Spans that reach ``KEEP`` stay.  Patterns start only where a
run of their characters starts and never give characters back, so they take
linear time on any text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.llm.columns import bound

KEEP = 0.5
CONTEXT_CHARS = 40
BLOCK = 128


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _remainder_is_one(hit: Column) -> Column:
    """The account check: country and check digits moved to the end, letters as 10 to 35, modulo 97."""
    plain = F.regexp_replace(hit, " ", "")
    moved = F.concat(F.substring(plain, 5, 100), F.substring(plain, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda left, c: ((left * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97).cast("int")
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda left, c: F.when(c == "", left).otherwise(step(left, c))) == 1


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda hit: F.length(_digits(hit)).between(low, high)


@dataclass(frozen=True)
class Kind:
    """``score`` counts for a span that passes ``check``; ``context`` words before it add ``context_score``.

    Only texts that hold the character ``needs`` are searched.
    """

    name: str
    needs: str
    pattern: str
    check: Callable[[Column], Column] | None
    score: float
    context: str
    context_score: float = 0.3


NUMBER = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
KINDS = (
    Kind(
        "email", "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None, 0.7, "e-?mail|contact|write|reach",
    ),
    Kind(
        "ip", "[0-9]",
        r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda hit: hit.rlike(rf"^{NUMBER}(?:\.{NUMBER}){{3}}$"), 0.6, r"\bip\b|address|host|server",
    ),
    Kind(
        "card", "[0-9]",
        r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}(?![ -]?[0-9])",
        lambda hit: F.call_function("luhn_check", _digits(hit)), 0.6, "card|visa|master|amex|credit|pay",
    ),
    Kind("phone", "[+]", r"\+[0-9][ ().0-9-]+[0-9]", _digit_count(9, 15), 0.6, "phone|tel|call|mobile|fax"),
    Kind(
        "iban", "[0-9]",
        r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
        _remainder_is_one, 0.6, "iban|account|bank|transfer",
    ),
    Kind("national_id", "[0-9]", r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", None, 0.3, r"\bssn\b|social|security|\bid\b"),
    Kind(
        "credential", "[0-9]",
        r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,128}+(?![A-Za-z0-9])",
        None, 0.3, r"(?:password|passwd|secret|token|key)\W*$",
    ),
)


def _pieces(text: Column, kind: Kind) -> Column:
    """The text cut at the matches of ``kind``: ``(before, hit, score)``, the last one without a hit.

    A failing check scores 0.
    """
    between = F.split(text, kind.pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def judged(before: Column, hit: Column) -> Column:
        near = F.lower(F.substr(before, F.greatest(F.length(before) - CONTEXT_CHARS + 1, F.lit(1)))).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, kind.context_score).otherwise(0.0)
        passed = F.when(kind.check(hit), score).otherwise(0.0) if kind.check else score
        return F.struct(before.alias("before"), hit.alias("hit"), F.when(hit.isNull(), 0.0).otherwise(passed).alias("score"))

    return F.zip_with(between, hits, judged)


def _spans(pieces: Column, rank: int, kind: Kind) -> Column:
    """Places of the kept hits, in code points.

    Every step of an aggregate copies what it has found, so pieces are handled a block at a time.
    """
    width = lambda p: F.length(p["before"]) + F.coalesce(F.length(p["hit"]), F.lit(0))

    def with_start(blocks: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        ends = lambda state, block: F.struct(
            F.aggregate(block, state["at"], lambda at, p: at + width(p)).alias("at"),
            F.concat(state["starts"], F.array(state["at"])).alias("starts"),
        )
        return F.aggregate(blocks, start, ends, lambda state: state["starts"])

    def cut(whole: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(whole), F.lit(BLOCK)), lambda first: F.slice(whole, first, BLOCK))

    found = lambda blocks: F.flatten(F.zip_with(blocks, with_start(blocks), lambda block, at: _block_spans(block, at, rank, kind)))
    return bound(bound(pieces, cut), found)


def _block_spans(pieces: Column, start: Column, rank: int, kind: Kind) -> Column:
    span = "struct<start:int,rank:int,end:int,kind:string,score:double>"
    empty = F.struct(start.alias("at"), F.array().cast(f"array<{span}>").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        fields = (start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"))
        new = F.array(F.struct(*fields, piece["score"].alias("score")).cast(span))
        kept = F.when(piece["score"] >= KEEP, F.concat(state["found"], new)).otherwise(state["found"])
        return F.struct(end.alias("at"), kept.alias("found"))

    return F.aggregate(pieces, empty, step, lambda state: state["found"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, spans array<struct<start, rank, end, kind, score>>`` for every row of ``docs``.

    Spans are code points, end exclusive, sorted by start, then by the order of
    ``KINDS``.  Matches of one kind do not overlap; those of different kinds
    may.  NULL and empty texts have an empty list; repeated rows are searched
    alike.
    """
    found = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    found = found.select(id_col, *[_hits(F.col("_text"), k, i) for i, k in enumerate(KINDS)])
    return found.select(id_col, F.sort_array(F.concat(*[F.col(f"_{k.name}") for k in KINDS])).alias("spans"))


def _hits(text: Column, kind: Kind, rank: int) -> Column:
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    return F.when(text.rlike(kind.needs) & text.rlike(kind.pattern), _spans(_pieces(text, kind), rank, kind)).otherwise(none).alias(f"_{kind.name}")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every kept span of ``text_col`` replaced by its kind in angle brackets.

    Kinds are masked in the order of ``KINDS``.  NULL and empty texts stay as
    they are; all other columns are untouched.
    """
    for kind in KINDS:
        mask = F.lit(f"<{kind.name.upper()}>")
        text = F.col(text_col)
        parts = F.transform(
            _pieces(text, kind),
            lambda p: F.concat(p["before"], F.when(p["score"] >= KEEP, mask).otherwise(F.coalesce(p["hit"], F.lit("")))),
        )
        docs = docs.withColumn(text_col, F.when(text.rlike(kind.needs) & text.rlike(kind.pattern), F.array_join(parts, "")).otherwise(text))
    return docs
