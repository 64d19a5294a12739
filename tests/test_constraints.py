"""Constraint dialects: worked examples of each rule, rendered as interval text."""

import pytest

from verscope.operators.constraints import parse_constraints

# (ecosystem, constraint, intervals, true flags)
VECTORS = [
    ("Cargo", "1.2.3", "[1.2.3, 2.0.0)", {"i_minor", "i_patch"}),
    ("Cargo", "^0.2.3", "[0.2.3, 0.3.0)", {"i_patch", "i_dev"}),
    ("Cargo", "^0.0.3", "[0.0.3, 0.0.4)", {"i_dev"}),
    ("Cargo", "^0.0", "[0.0.0, 0.1.0)", {"i_patch", "i_dev"}),
    ("Cargo", "^0", "[0.0.0, 1.0.0)", {"i_minor", "i_patch", "i_dev"}),
    ("Cargo", "~1.2", "[1.2.0, 1.3.0)", {"i_patch"}),
    ("Cargo", "*", "[0.0.0, inf)", {"i_major", "i_minor", "i_patch"}),
    ("Cargo", "0.3.*", "[0.3.0, 0.4.0)", {"i_patch", "i_dev"}),
    ("Cargo", "=1.2", "[1.2.0, 1.2.0]", set()),
    ("Cargo", ">= 0.2, < 0.4", "[0.2.0, 0.4.0)", {"i_patch", "i_dev"}),
    ("Cargo", "^1.0.0-beta.1", "[1.0.0, 2.0.0)", {"i_minor", "i_patch"}),
    ("Cargo", "0.1.0 - 2", "[0.1.0, 0.2.0)", {"i_patch", "i_dev"}),
    ("Cargo", "^1.*", "empty", {"i_empty"}),
    ("Cargo", ">2, <1", "empty", {"i_empty"}),
    ("Cargo", "!=1.2.3", "empty", {"i_empty"}),
    ("Cargo", "1 2", "empty", {"i_empty"}),
    ("Cargo", "   ", "[0.0.0, inf)", {"i_major", "i_minor", "i_patch"}),
    ("Rubygems", "1.2", "[1.2.0, 1.2.0]", set()),
    ("Rubygems", "~> 0.2", "[0.2.0, 1.0.0)", {"i_minor", "i_patch", "i_dev"}),
    ("Rubygems", "~> 1.5.3", "[1.5.3, 1.6.0)", {"i_patch"}),
    ("Rubygems", "~> 1", "empty", {"i_empty"}),
    ("Rubygems", ">= 0", "[0.0.0, inf)", {"i_major", "i_minor", "i_patch"}),
    ("Rubygems", "< 1.0", "[0.0.0, 1.0.0)", {"i_minor", "i_patch", "i_dev"}),
    ("Rubygems", "<= 1.0", "[0.0.0, 1.0.0]", {"i_minor", "i_patch"}),
    ("Rubygems", "> 0.9", "(0.9.0, inf)", {"i_major", "i_minor", "i_patch"}),
    ("Rubygems", "~> 1.2, != 1.2.5", "[1.2.0, 1.2.5) (1.2.5, 2.0.0)", {"i_minor", "i_patch"}),
    ("Rubygems", "0.1.0 - 2", "[0.1.0, 0.1.0]", {"i_dev"}),
    ("Rubygems", "= 1.2.3.4", "empty", {"i_empty"}),
    ("Rubygems", ">1.0.0, <1.0.1", "(1.0.0, 1.0.1)", set()),
    ("Rubygems", "^1.2", "empty", {"i_empty"}),
    ("Packagist", "^0.0.3", "[0.0.3, 0.1.0)", {"i_patch", "i_dev"}),
    ("Packagist", "^0", "[0.0.0, 0.1.0)", {"i_patch", "i_dev"}),
    ("Packagist", "~1.2", "[1.2.0, 2.0.0)", {"i_minor", "i_patch"}),
    ("Packagist", "v1.2.3@dev", "[1.2.3, 1.2.3]", set()),
    ("Packagist", ">=1.2.*", "[1.2.0, 1.3.0)", {"i_patch"}),
    ("Packagist", ">=1.0 <1.5", "[1.0.0, 1.5.0)", {"i_patch"}),
    ("Packagist", "^1.0 | ^2.0", "[1.0.0, 3.0.0)", {"i_minor", "i_patch"}),
    ("Packagist", "1.0 - 2.0", "[1.0.0, 2.1.0)", {"i_minor", "i_patch"}),
    ("Packagist", "1.2.3 - 2", "[1.2.3, 3.0.0)", {"i_minor", "i_patch"}),
    ("Packagist", "~1.2@dev", "empty", {"i_empty"}),
    ("Packagist", "dev-master", "empty", {"i_empty"}),
    ("Packagist", "1.* - 2", "empty", {"i_empty"}),
    ("NPM", "1.2.3", "[1.2.3, 1.2.3]", set()),
    ("NPM", "1.x", "[1.0.0, 2.0.0)", {"i_minor", "i_patch"}),
    ("NPM", "^0.0.3", "[0.0.3, 0.0.4)", {"i_dev"}),
    ("NPM", "^0.x", "[0.0.0, 1.0.0)", {"i_minor", "i_patch", "i_dev"}),
    ("NPM", "~0.2.3", "[0.2.3, 0.3.0)", {"i_patch", "i_dev"}),
    ("NPM", ">=1.2.0", "[1.2.0, inf)", {"i_major", "i_minor", "i_patch"}),
    ("NPM", ">=1.2", "[1.2.0, 1.3.0)", {"i_patch"}),
    ("NPM", "<2", "[2.0.0, 3.0.0)", {"i_minor", "i_patch"}),
    ("NPM", ">=1.2 <2", "empty", {"i_empty"}),
    ("NPM", "1.2.3 - 2.3.4", "[1.2.3, 2.3.4]", {"i_minor", "i_patch"}),
    ("NPM", "^0.1.0 || ^2.0.0", "[0.1.0, 0.2.0) [2.0.0, 3.0.0)", {"i_patch"}),
    ("NPM", "^1.0.0 || latest", "empty", {"i_empty"}),
    ("NPM", "^*", "empty", {"i_empty"}),
    ("NPM", "01.2.3", "empty", {"i_empty"}),
    ("NPM", "  ^0.1.0 ", "[0.1.0, 0.2.0)", {"i_patch", "i_dev"}),
    ("NPM", "1.0.0 || 1.0.1", "[1.0.0, 1.0.0] [1.0.1, 1.0.1]", set()),
    ("NPM", "^1.2.3 || ^1.5.0", "[1.2.3, 2.0.0)", {"i_minor", "i_patch"}),
    ("NPM", "99999999999999999999.0.0", "[99999999999999999999.0.0, 99999999999999999999.0.0]", set()),
    ("NPM", "^99999999999999999999.0.0", "[99999999999999999999.0.0, 100000000000000000000.0.0)", {"i_minor", "i_patch"}),
    ("Cargo", ">=0.1.0, <9999999999999999999.0.0", "[0.1.0, 9999999999999999999.0.0)", {"i_minor", "i_patch"}),
    ("Cargo", "^0.19.9", "[0.19.9, 0.20.0)", {"i_patch", "i_dev"}),
    ("Cargo", "~1.2.3", "[1.2.3, 1.3.0)", {"i_patch"}),
    ("Cargo", "007.010.0", "[7.10.0, 8.0.0)", {"i_minor", "i_patch"}),
    ("Rubygems", "~ > 1.2", "empty", {"i_empty"}),
    ("Rubygems", "> = 1.0", "empty", {"i_empty"}),
    ("Rubygems", "! = 1.0", "empty", {"i_empty"}),
    ("Rubygems", " ~>  1.2 , !=  1.5 ", "[1.2.0, 1.5.0) (1.5.0, 2.0.0)", {"i_minor", "i_patch"}),
]

FLAGS = ["i_empty", "i_major", "i_minor", "i_patch", "i_dev"]


def _text(intervals):
    if not intervals:
        return "empty"
    return " ".join(("[" if i.lo_closed else "(") + i.lo + ", " + (i.hi or "inf")
                    + ("]" if i.hi_closed else ")") for i in intervals)


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(e, c) for e, c, _, _ in VECTORS], "ecosystem string, constraint string")
    return {(r.ecosystem, r.constraint): r for r in parse_constraints(df).collect()}


@pytest.mark.parametrize("eco,constraint,want,flags", VECTORS)
def test_vector(parsed, eco, constraint, want, flags):
    row = parsed[(eco, constraint)]
    assert _text(row.intervals) == want
    assert {f for f in FLAGS if row[f]} == flags


def test_null_constraint_is_skipped(spark):
    df = spark.createDataFrame([("NPM", None)], "ecosystem string, constraint string")
    assert parse_constraints(df).count() == 0


MANY = 100_000
LONG = [
    ("Cargo", ", ".join([">=0.1.0"] * MANY), 1), ("Cargo", "1.0.0," * MANY, 0),
    ("Rubygems", ",".join(f"!= 1.{i}" for i in range(MANY)), MANY + 1),
    ("Packagist", " ".join([">=0.1.0"] * MANY), 1), ("Packagist", "|".join(f"1.0.{2 * i}" for i in range(MANY)), MANY),
    ("NPM", " ".join(["<2.0.0"] * MANY), 1), ("NPM", "||".join(f"1.0.{2 * i}" for i in range(MANY)), MANY),
    ("NPM", "1.0.0-" + ".".join("a" * MANY), 1), ("NPM", " " * MANY + "x y", 0),
]


@pytest.mark.parametrize("at", range(len(LONG)))
def test_very_long_constraints(spark, at):
    ecosystem, constraint, intervals = LONG[at]
    df = spark.createDataFrame([(ecosystem, constraint)], "ecosystem string, constraint string")
    assert [r.n for r in parse_constraints(df).selectExpr("size(intervals) n").collect()] == [intervals]
