"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a built-in function of Spark. The patterns are possessive and match
only from the start of a run of their characters, so a long run is read once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of context on either side of a span, and the score from which a span counts.
CONTEXT, ENOUGH = 40, 0.5
#: Values that are added up at once; an array grows by being copied.
BLOCK = 256
SPAN = "array<struct<kind:string,start:int,end:int,score:double,certain:boolean>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def is_card_number(text: Column) -> Column:
    """13 to 19 digits that pass the Luhn check."""
    return F.length(_digits(text)).between(13, 19) & F.call_function("luhn_check", _digits(text))


def is_iban(text: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, its first four characters last and A to Z read as 10 to 35."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), sign) - 1
        return (rest * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Rule:
    """What proposes a kind of data, what confirms it, and how sure that makes us.

    A rule that is ``certain`` reports whatever it confirms. Other spans need a score
    of :data:`ENOUGH`: ``score``, plus 0.3 for a word of ``near`` beside it, less 0.3 for one of :data:`FAR`.
    With ``rejected``, a rule only searches what that other rule proposed but did not confirm.
    Texts without the character ``sign`` are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    certain: bool = False
    score: float = 0.9
    near: str = ""
    rejected: Rule | None = None
    sign: str = ""


#: Words beside numbers that are no personal data.
FAR = "order|invoice|serial|version|isbn|part|model|article"
PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9][0-9]?)"
CARD_WORDS, PHONE_WORDS = "card|visa|credit|debit|payment", "tel|phone|call|fax|mobile"
CARD = Rule("card", r"[0-9](?:[ -]?[0-9])++", lambda found: (F.length(_digits(found)) > 15) & is_card_number(found),
            certain=True, near=CARD_WORDS)
RULES = [
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda found: F.lit(True), certain=True, sign="@"),
    Rule("ip", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda found: found.rlike(rf"^{PART}\.{PART}\.{PART}\.{PART}$"), certain=True, score=0.7, near="address|host|server|login"),
    CARD,
    # Numbers side by side, which the rule above takes as one.
    Rule("card", r"(?<![0-9])(?:[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{13,19})(?![0-9])",
         is_card_number, score=0.5, near=CARD_WORDS, rejected=CARD),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda found: F.length(_digits(found)).between(8, 15),
         certain=True, score=0.8, near=PHONE_WORDS, sign="+"),
    # The first branch takes up international numbers, which the rule above reports.
    Rule("phone", r"(?=[+(0-9])(?:\+[ ().0-9-]++|(?<![0-9])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9]))",
         lambda found: ~found.startswith("+"), score=0.3, near=PHONE_WORDS),
    Rule("iban", r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         is_iban, near="iban|account|konto|bank"),
    Rule("ssn", r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda found: ~found.rlike("^(?:000|666|9)|-00-|0000$"), score=0.3, near="ssn|social security"),
]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sums_before(values: Column) -> Column:
    """For each number of an array, the sum of those before it."""

    def one(state: Column, value: Column) -> Column:
        return F.struct((state["sum"] + value).alias("sum"), F.concat(state["all"], F.array(state["sum"])).alias("all"))

    def block(state: Column, start: Column) -> Column:
        begin = F.struct(state["sum"].alias("sum"), F.lit([]).cast("array<int>").alias("all"))
        return _let(F.aggregate(F.slice(values, start, BLOCK), begin, one), lambda b: F.struct(
            b["sum"].alias("sum"), F.concat(state["all"], F.array(b["all"])).alias("all")))

    begin = F.struct(F.lit(0).alias("sum"), F.lit([]).cast("array<array<int>>").alias("all"))
    return F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(values), F.lit(BLOCK)), begin, block)["all"])


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right: ``start`` and ``end`` (from 0, end exclusive, in characters), ``found`` and the text ``around``."""

    def placed(found: Column, gaps: Column) -> Column:
        sizes = F.transform(found, lambda m, i: F.length(gaps[i]) + F.length(m))
        return _let(_let(sizes, _sums_before), lambda before: F.transform(found, lambda m, i: F.struct(
            (before[i] + F.length(gaps[i])).alias("start"), (before[i] + F.length(gaps[i]) + F.length(m)).alias("end"), m.alias("found"),
            F.concat_ws(" ", F.right(gaps[i], F.lit(CONTEXT)), F.left(gaps[i + 1], F.lit(CONTEXT))).alias("around"))))

    none = F.lit([]).cast("array<struct<start:int,end:int,found:string,around:string>>")
    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), lambda found: F.when(F.size(found) == 0, none).otherwise(
        _let(F.split(text, pattern, -1), lambda gaps: placed(found, gaps))))


def _proposals(text: Column, rule: Rule) -> Column:
    if rule.sign:
        text = F.when(F.contains(text, F.lit(rule.sign)), text).otherwise("")
    if rule.rejected is None:
        return matches(text, rule.pattern)
    outer = F.filter(matches(text, rule.rejected.pattern), lambda m: ~rule.rejected.confirm(m["found"]))
    return F.flatten(F.transform(outer, lambda o: F.transform(matches(o["found"], rule.pattern), lambda m: F.struct(
        (o["start"] + m["start"]).alias("start"), (o["start"] + m["end"]).alias("end"), m["found"].alias("found"), o["around"].alias("around")))))


def _spans(text: Column, rule: Rule) -> Column:
    """The spans that ``rule`` proposes and confirms and that score enough."""

    def scored(m: Column) -> Column:
        close = F.when(m["around"].rlike(rf"(?i)\b(?:{rule.near})"), 0.3).otherwise(0.0) if rule.near else F.lit(0.0)
        score = F.lit(rule.score) + close - F.when(m["around"].rlike(rf"(?i)\b(?:{FAR})\b"), 0.3).otherwise(0.0)
        return F.struct(F.lit(rule.kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                        F.round(F.least(score, F.lit(1.0)), 2).alias("score"), F.lit(rule.certain).alias("certain"))

    spans = F.transform(F.filter(_proposals(text, rule), lambda m: rule.confirm(m["found"])), scored)
    return (spans if rule.certain else F.filter(spans, lambda s: s["score"] >= ENOUGH)).cast(SPAN)


def personal_data(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every text, by kind in the order of ``rules``, then by start.

    A span has ``kind``, ``start`` and ``end`` (in characters from 0, end exclusive), ``score``
    (0 to 1) and ``certain``. Spans of different kinds may overlap. Null and empty texts have
    no spans, repeated rows each keep theirs, and columns besides ``doc_id`` and ``text`` are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = dict.fromkeys(r.kind for r in rules)
    found = [F.array_sort(F.concat(*[_spans(text, r) for r in rules if r.kind == k])) for k in kinds]
    return docs.select("doc_id", F.concat(*found).alias("spans"))
