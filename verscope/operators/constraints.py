"""Dependency constraints as unions of version intervals, for four dialects.

A constraint is a list of alternatives, each a list of terms that must all hold. One pass of a
regular expression walks over an alternative's terms, each starting where the last one ended, and
leaves their fields. A term turns into a lower and an upper end. Most run from their version up to
the one with some part raised by one; a dialect is little more than the rule which part that is.
Terms then intersect and alternatives merge. Anything that a dialect does not accept leaves the
whole constraint empty.

All of this happens inside a row, in time that grows with the text: a constraint of a hundred
thousand terms is read like any other.

Parts of versions are digits of any length. For sorting they are held as text that starts with the
number of digits. A bound adds `side`: 0 stands just before its version and 1 just after it, so
every interval is `lo <= version < hi`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verscope.session import settled

#: Sorts behind every part.
ENDLESS = "~"
BOUND = "struct<major:string,minor:string,patch:string,side:int>"
BOUNDS = f"array<struct<lo:{BOUND},hi:{BOUND}>>"


class Grammar(NamedTuple):
    """How a dialect writes constraints, as regular expressions."""

    operators: str
    part: str
    suffix: str
    between: str = ""  # parts, beside the dot
    prefix: str = ""
    until: str | None = None  # joins both ends of a range
    term_separator: str = r"\s*,\s*"
    alternative_separator: str | None = None

    def version(self) -> str:
        dot = rf"{self.between}\.{self.between}"
        return rf"{self.prefix}({self.part})(?:{dot}({self.part})(?:{dot}({self.part})(?:{self.suffix})?)?)?"

    def term(self) -> str:
        """The next term. Groups: operator, three parts, and three parts of a range's other end."""
        other = rf"{self.until}{self.version()}" if self.until else "(?!)()()()"
        return rf"(?:^\s*|(?!^)\G{self.term_separator})({self.operators})?\s*{self.version()}(?:{other})?"


GRAMMARS = {
    "Cargo": Grammar("<=|>=|[<>=~^]", r"[0-9]+|\*", r"\s*-\s*[.0-9A-Za-z-]+", between=r"\s*"),
    "Rubygems": Grammar("!=|<=|>=|~>|[<>=]", "[0-9]+", r"\s*-\s*[.0-9A-Za-z-]+", between=r"\s*"),
    "Packagist": Grammar(
        r"!=|<=|>=|[<>=~^]", r"[0-9]+|\*", "[@.0-9A-Za-z-]+", prefix="[vV]?", until="(?: - |-)",
        term_separator=r"\s*,?\s*", alternative_separator=r"\|\|?"),
    "NPM": Grammar(
        "<=|>=|[<>=~^]", r"0|[1-9][0-9]*|[xX*]", r"(?:-[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*+)?(?:\+[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*+)?",
        prefix="[vV]?", until=r"\s+-\s+", term_separator=r"\s+", alternative_separator=r"\|\|"),
}


#: Which part a term's upper end raises, by dialect: 1 to 3, 0 for no upper end, -1 for a term that
#: is not allowed. Null leaves the term to its comparison.
RAISED_PART = {
    "Cargo": """CASE WHEN t.wild THEN if(t.operator = '', t.given, -1) WHEN t.operator IN ('', '^') THEN t.leading
                     WHEN t.operator = '~' THEN least(t.given, 2) END""",
    "Rubygems": "CASE WHEN t.operator = '~>' THEN if(t.given > 1, t.given - 1, -1) END",
    "Packagist": """CASE WHEN t.wild THEN t.given WHEN t.operator = '^' THEN if(t.major != '0', 1, 2)
                         WHEN t.operator = '~' THEN greatest(t.given - 1, 1) END""",
    "NPM": """CASE WHEN t.operator IN ('^', '~') AND t.given = 0 THEN -1 WHEN t.operator = '^' THEN t.leading
                   WHEN t.operator = '~' THEN least(t.given, 2) WHEN t.given < 3 THEN t.given END""",
}

# The functions up to `bounds_of_constraint` write SQL. Names before an arrow stand for values that are computed once.


def by_dialect(values: dict[str, str]) -> str:
    """The value of each row's ecosystem; null for ecosystems without constraints."""
    return f"CASE ecosystem {' '.join(f"WHEN '{name}' THEN {value}" for name, value in values.items())} END"


def let(name: str, value: str, use: str) -> str:
    return f"get(transform(array({value}), {name} -> {use}), 0)"


def sortable(digits: str) -> str:
    """A part as text whose order is that of the numbers."""
    return f"concat(lpad(length({digits}), 9, '0'), {digits})"


def raised(digits: str) -> str:
    """The number after the one that the digits write."""
    more = "if(kept = '', '1', concat(left(kept, length(kept) - 1), int(right(kept, 1)) + 1))"
    return let("kept", f"trim(TRAILING '9' FROM {digits})", f"rpad({more}, length({digits}) + int(kept = ''), '0')")


def bound(major: str, minor: str, patch: str, side: int) -> str:
    """A place in the order of versions; the parts are SQL for digits without leading zeros."""
    return f"named_struct('major', {sortable(major)}, 'minor', {sortable(minor)}, 'patch', {sortable(patch)}, 'side', {side})"


START = bound("'0'", "'0'", "'0'", 0)
END = f"named_struct('major', '{ENDLESS}', 'minor', '{ENDLESS}', 'patch', '{ENDLESS}', 'side', 0)"


def version_fields(first: int, name: str = "") -> str:
    """Parts without leading zeros, how many are `given` before a wildcard or the end, and `wild`.

    The parts stand in f[first] and after. Neither a wildcard nor an empty text sorts among digits.
    """
    parts = [f"f[{first + i}]" for i in range(3)]
    given = f"CASE {' '.join(f"WHEN {part} NOT BETWEEN '0' AND '9~' THEN {i}" for i, part in enumerate(parts))} ELSE 3 END"
    digits = [f"if({given} > {i}, coalesce(nullif(trim(LEADING '0' FROM {part}), ''), '0'), '0')" for i, part in enumerate(parts)]
    wild = f"arrays_overlap(array({', '.join(parts)}), array('*', 'x', 'X'))"
    fields = dict(zip(("major", "minor", "patch", "given", "wild"), (*digits, given, wild)))
    return ", ".join(f"'{name}{field}', {value}" for field, value in fields.items())


def term_interval() -> str:
    """The interval of a term with fields f: `lo`, `hi`, `point` for a version that it leaves out, and `ok`.

    Found holds its alternative's terms: ranges of NPM stand alone.
    """
    own = f"named_struct('operator', f[0], 'is_range', f[4] != '', {version_fields(1)}, {version_fields(4, 'to_')})"
    leading = "CASE WHEN v.major != '0' THEN 1 WHEN v.minor != '0' THEN 2 WHEN v.patch != '0' THEN 3 ELSE v.given END"
    copied = ", ".join(f"'{name}', v.{name}" for name in (
        "operator", "is_range", "major", "minor", "patch", "given", "wild", "to_given", "to_wild"))
    ends = ", ".join(f"'end_{part}', if(v.is_range, v.to_{part}, v.{part})" for part in ("major", "minor", "patch"))
    term = let("v", own, f"named_struct('leading', {leading}, {copied}, {ends})")

    up = f"if(t.is_range, if(t.to_given < 3, t.to_given, NULL), {by_dialect(RAISED_PART)})"
    left, end = ("t.major", "t.minor", "t.patch"), ("t.end_major", "t.end_minor", "t.end_patch")
    above = [[raised(end[0]), "'0'", "'0'"], [end[0], raised(end[1]), "'0'"], [end[0], end[1], raised(end[2])]]
    compared = "if(t.is_range OR t.operator = '', '=', t.operator)"
    interval = f"""named_struct(
        'lo', CASE WHEN up IS NULL AND {compared} = '>' THEN {bound(*left, 1)}
                   WHEN up IS NULL AND {compared} IN ('<', '<=', '!=') THEN {START} ELSE {bound(*left, 0)} END,
        'hi', CASE {' '.join(f'WHEN up = {i + 1} THEN {bound(*parts, 0)}' for i, parts in enumerate(above))}
                   WHEN up IS NULL AND {compared} = '<' THEN {bound(*end, 0)}
                   WHEN up IS NULL AND {compared} IN ('<=', '=') THEN {bound(*end, 1)} ELSE {END} END,
        'point', CASE WHEN up IS NULL AND {compared} = '!=' THEN {bound(*left, 0)} END,
        'ok', coalesce(up >= 0, true) AND (NOT t.is_range OR (
            NOT t.wild AND NOT t.to_wild AND t.operator = '' AND (size(found) = 2 OR ecosystem != 'NPM'))))"""
    return let("t", term, let("up", up, interval))


def pieces() -> str:
    """What the sorted points of e leave between its ends, in order."""
    after = "named_struct('major', p.major, 'minor', p.minor, 'patch', p.patch, 'side', 1)"
    return f"""filter(transform(sequence(0, size(e.points)), i -> named_struct(
        'lo', if(i = 0, e.lo, greatest(e.lo, {let('p', 'get(e.points, i - 1)', after)})),
        'hi', if(i = size(e.points), e.hi, least(e.hi, get(e.points, i))))), x -> x.lo < x.hi)"""


def alternative_intervals() -> str:
    """The intervals that satisfy all terms of the alternative a; null if its dialect does not accept it."""
    # Accepted terms leave ';' behind them, which no dialect knows; the rest stays as it is.
    patterns = by_dialect({name: f"r'{grammar.term()}'" for name, grammar in GRAMMARS.items()})
    found = f"split(regexp_replace(a, {patterns}, '$1,$2,$3,$4,$5,$6,$7;'), ';')"
    accepted = r"size(found) > 1 AND element_at(found, -1) RLIKE r'^\s*$' AND NOT contains(a, ';')"
    terms = f"transform(slice(found, 1, size(found) - 1), x -> {let('f', "split(x, ',')", term_interval())})"
    ends = """named_struct('lo', array_max(terms.lo), 'hi', array_min(terms.hi),
                           'points', array_sort(filter(terms.point, p -> p IS NOT NULL)))"""
    intersected = f"CASE WHEN forall(terms, t -> t.ok) THEN {let('e', ends, pieces())} END"
    return let("found", found, f"CASE WHEN {accepted} THEN {let('terms', terms, intersected)} END")


def merged(intervals: str) -> str:
    """Sorted intervals that neither overlap nor touch.

    With all lower and all upper ends sorted on their own, a gap lies wherever the next lower end
    is beyond as many upper ends as intervals have begun.
    """
    ends = f"named_struct('lo', array_sort({intervals}.lo), 'hi', array_sort({intervals}.hi))"
    begins = "filter(e.lo, (x, i) -> i = 0 OR x > get(e.hi, i - 1))"
    stops = "filter(e.hi, (x, i) -> i = size(e.hi) - 1 OR get(e.lo, i + 1) > x)"
    return let("e", ends, f"zip_with({begins}, {stops}, (lo, hi) -> named_struct('lo', lo, 'hi', hi))")


def bounds_of_constraint() -> Column:
    """The bounds of each row's `constraint` in its `ecosystem`'s dialect; none if it is not accepted."""
    # A hyphen with a space on either side joins a range; Packagist asks for no more.
    text = r"if(ecosystem = 'Packagist', regexp_replace(constraint, r'\s+-\s*|\s*-\s+', ' - '), constraint)"
    alternatives = by_dialect({
        name: f"split({text}, r'{grammar.alternative_separator}')" if grammar.alternative_separator else f"array({text})"
        for name, grammar in GRAMMARS.items()})
    united = let("parts", f"transform({alternatives}, a -> {alternative_intervals()})",
                 f"CASE WHEN NOT exists(parts, x -> x IS NULL) THEN {let('all', 'flatten(parts)', merged('all'))} END")
    return F.expr(rf"""CASE WHEN constraint RLIKE r'^\s*$' THEN array(named_struct('lo', {START}, 'hi', {END}))
                            ELSE coalesce({united}, CAST(array() AS {BOUNDS})) END""")


def version_bound() -> Column:
    """The place of a row's version, whose parts are in `major`, `minor` and `patch`."""
    return F.expr(bound("string(major)", "string(minor)", "string(patch)", 0))


def parse_constraints(constraints: DataFrame) -> DataFrame:
    """Intervals and flags of each distinct row of constraints (ecosystem, constraint).

    Returns `bounds` (as sortable text), `intervals` (versions as 'M.m.p', hi null if unbounded)
    and i_empty, i_major, i_minor, i_patch, i_dev. Null constraints are left out; blank ones allow
    every version. The result is computed once and kept: otherwise filters on the flags would move
    below the search for distinct constraints, and read a constraint wherever it occurs.
    """
    known = constraints.select("ecosystem", "constraint").where("constraint is not null").distinct()
    return settled(with_flags(known.withColumn("bounds", bounds_of_constraint())))


def with_flags(parsed: DataFrame) -> DataFrame:
    """Add the intervals as text, and what kinds of updates they let in."""
    bounds = F.col("bounds")
    lowest = F.get(bounds, F.lit(0)).lo
    line = lambda b: F.struct(b.major, b.minor)
    version = lambda b: F.concat_ws(".", *(F.substring(b[n], 10, 1 << 30) for n in ("major", "minor", "patch")))
    bounded = lambda x: x.hi.major != ENDLESS
    intervals = F.transform(bounds, lambda x: F.struct(
        version(x.lo).alias("lo"), (x.lo.side == 0).alias("lo_closed"),
        F.when(bounded(x), version(x.hi)).alias("hi"), (bounded(x) & (x.hi.side == 1)).alias("hi_closed")))
    one = F.expr(bound("'1'", "'0'", "'0'", 0))
    some = F.size(bounds) > 0
    return parsed.select(
        "ecosystem", "constraint", "bounds", intervals.alias("intervals"), (~some).alias("i_empty"),
        (some & F.exists(bounds, lambda x: ~bounded(x))).alias("i_major"),
        (some & F.exists(bounds, lambda x: (x.lo.major <= lowest.major) & (x.hi.major > lowest.major))).alias("i_minor"),
        (some & F.exists(bounds, lambda x: (line(x.lo) <= line(lowest)) & (line(x.hi) > line(lowest)))).alias("i_patch"),
        (some & F.forall(bounds, lambda x: x.hi <= one)).alias("i_dev"))


def admits(bounds: Column, version: Column) -> Column:
    """Whether a constraint's bounds hold a version, given as a bound of side 0."""
    return F.exists(bounds, lambda x: (x.lo <= version) & (version < x.hi))


def admits_earlier(bounds: str, version: str) -> Column:
    """Whether a constraint's bounds hold any version below this one; both are names of columns."""
    after = sortable(raised("substring(x.lo.patch, 10)"))
    lowest = f"named_struct('major', x.lo.major, 'minor', x.lo.minor, 'patch', if(x.lo.side = 1, {after}, x.lo.patch), 'side', 0)"
    return F.expr(f"exists({bounds}, x -> {let('first', lowest, f'first < {version} AND first < x.hi')})")


def annotate(edges: DataFrame, parsed: DataFrame) -> DataFrame:
    """Put each constraint's intervals and flags on every edge.

    The distinct constraints are few, so adaptive execution broadcasts them once it has measured
    their size, and otherwise splits the partitions of popular ones.
    """
    facts = parsed.drop("bounds")
    return edges.join(facts, ["ecosystem", "constraint"], "left").select(
        "ecosystem", "source", "version", "target", "constraint", "rank", "intervals", "i_empty", "i_major", "i_minor", "i_patch", "i_dev")
