"""Secrets in texts: assigned passwords and tokens, access keys, hexadecimal keys and other random strings.

Named forms are found by fixed rules and always count.  Other long strings are
taken for keys when they look random: a battery of tests (uniform use of the
alphabet, runs, serial correlation) gives each string a p-value under its
inferred encoding.  How random ordinary names, paths and titles look is
measured on strings of the same encoding and length made from the words of the
same text, and for each encoding and length class the limit is set so that at
most a twentieth of the reported strings are ordinary ones.  Everything runs as
Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]{12,}+"
_HEX = r"[0-9a-f]{32,}+"
_LONG = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?![A-Za-z0-9+/_-])"

_WORD = r"(?<![A-Za-z0-9+/_-])[A-Za-z]{3,12}+(?![A-Za-z0-9+/_-])"

#: Letters from the most to the least frequent in English, so that ordinary text uses the parts of an alphabet unevenly.
_LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
#: The signs of each encoding; - and _ stand for + and / in some.
_ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": _LETTERS.upper() + "234567",
    "base36": _LETTERS + "0123456789",
    "upper base36": _LETTERS.upper() + "0123456789",
    "base64": _LETTERS + "0123456789+/" + _LETTERS.upper(),
}
#: Words for texts that have few of their own.
_COMMON_WORDS = ("the and for with from this that have not are was were can will all one new file data list table image report "
                 "chapter section index example test user name value page number time year world state public service system").split()
#: p-values are counted in steps of a quarter of a power of ten, down to 1e-20.
_STEPS = 80
_FALSE_REPORTS = 0.05
#: Ordinary strings made for each long string, and their greatest length (longer ones only look less random).
_ORDINARY, _ORDINARY_LENGTH = 40, 80


def _matches(text: Column, pattern: str) -> Column:
    """start, end and text of each match, in characters."""
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.split(text, pattern, -1).alias("gap"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(part["match"].isNull(), done["spans"]).otherwise(F.array_append(done["spans"], span)).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, empty, add, lambda done: done["spans"]))


def _tail(z: Column) -> Column:
    """The chance that a standard normal value lies above z (rational approximation, error under 1e-7)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    weights = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
    series = reduce(lambda rest, weight: t * (F.lit(weight) + rest), reversed(weights), F.lit(0.0))
    above = F.exp(-z * z / 2) / 2.5066282746310002 * series
    return F.when(z >= 0, above).otherwise(1 - above)


def _encoding(match: Column) -> Column:
    """The name of an alphabet; NULL for strings that mix too few kinds of signs to be a key."""
    return (F.when(match.rlike("^[0-9a-fA-F]+$") & match.rlike("[0-9]") & match.rlike("[a-fA-F]"), F.lit("hex"))
            .when(match.rlike("^[A-Z2-7]+$") & match.rlike("[2-7]"), F.lit("base32"))
            .when(match.rlike("^[a-z0-9]+$") & match.rlike("[a-z]") & match.rlike("[0-9]"), F.lit("base36"))
            .when(match.rlike("^[A-Z0-9]+$") & match.rlike("[A-Z]") & match.rlike("[0-9]"), F.lit("upper base36"))
            .when(match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]"), F.lit("base64")))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def randomness(match: Column, alphabet: Column) -> Column:
    """The p-value of a string under the hypothesis that it is random in an alphabet.

    The least of three p-values, times three: chi-squared for eight or nine
    equal parts of the alphabet (Wilson-Hilferty), number of runs in the lower and
    the upper half, and correlation of neighbours.
    """
    size = F.length(alphabet)
    half, bins = F.floor(size / 2), F.when(size % 8 == 0, 8).otherwise(9)
    plain = F.when(size == 16, F.lower(match)).otherwise(F.translate(match, "-_", "+/"))
    middle, variance = (size - 1) / 2, (size * size - 1) / 12

    def measure(v: Column) -> Column:
        n = F.size(v).cast("double")
        pairs = F.arrays_zip(F.slice(v, 1, F.size(v) - 1).alias("x"), F.slice(v, 2, F.size(v) - 1).alias("y"))
        parts = F.transform(F.sequence(F.lit(0), bins - 1),
                            lambda b: F.size(F.filter(v, lambda x: F.floor(x * bins / size) == b)).cast("double"))
        return F.struct(
            n.alias("n"), F.size(F.filter(v, lambda x: x >= half)).cast("double").alias("upper"),
            F.aggregate(parts, F.lit(0.0), lambda s, x: s + F.pow(x - n / bins, F.lit(2)) * bins / n).alias("chi"),
            (1 + F.size(F.filter(pairs, lambda p: (p["x"] >= half) != (p["y"] >= half)))).alias("runs"),
            F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["x"] - middle) * (p["y"] - middle)).alias("serial"))

    def combine(m: Column) -> Column:
        free = bins - 1
        uneven = (F.pow(m["chi"] / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        mean = 1 + 2 * m["upper"] * (m["n"] - m["upper"]) / m["n"]
        spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (m["n"] - 1), F.lit(0.01)))
        scores = F.array(uneven, F.abs((m["runs"] - mean) / spread), F.abs(m["serial"] / (variance * F.sqrt(m["n"] - 1))))
        return F.least(F.lit(1.0), 3 * F.array_min(F.transform(scores, lambda z, i: F.when(i == 0, 1).otherwise(2) * _tail(z))))

    return _bound(F.transform(F.split(plain, ""), lambda sign: F.instr(alphabet, sign) - 1), lambda v: _bound(measure(v), combine))


def _step(p: Column) -> Column:
    """The number of quarter powers of ten by which a p-value is below 1, rounded so that it never looks smaller."""
    return F.least(F.lit(_STEPS), F.floor(-4 * F.log10(F.greatest(p, F.lit(1e-300))))).cast("int")


def _length_class(match: Column) -> Column:
    return F.least(F.lit(4), F.floor(F.log2(F.length(match) / 20.0) * 2)).cast("int")


def _ordinary(words: Column, encoding: Column, length: Column, seed: Column) -> Column:
    """Names, paths and titles as people write them, from successive words and numbers, of a string's encoding and length."""
    separators = F.array(*map(F.lit, ["", "-", "/", "_"]))
    common = F.array(*map(F.lit, _COMMON_WORDS))

    def make(i: Column) -> Column:
        first = F.pmod(F.xxhash64(seed, i), F.greatest(F.size(words), F.lit(1))).cast("int") + 1
        some = F.concat(F.slice(words, first, 30), F.slice(common, (F.pmod(first + i, F.lit(len(_COMMON_WORDS) - 30)) + 1).cast("int"), 30))
        parts = F.transform(some, lambda word, j: F.concat(
            F.initcap(word), F.when((i + j) % 3 == 0, F.pmod(F.xxhash64(word, i), F.lit(2100)).cast("string")).otherwise("")))
        plain = F.array_join(parts, "")
        title = F.array_join(F.transform(parts, lambda part: F.concat(part, F.get(separators, (i % 4).cast("int")))), "")
        written = (F.when(encoding == "base64", title)
                   .when(encoding == "base36", F.lower(plain)).when(encoding == "upper base36", F.upper(plain))
                   .when(encoding == "base32", F.translate(F.upper(plain), "0189", "2345"))
                   .otherwise(F.translate(F.lower(plain), "abcdefghijklmnopqrstuvwxyz", "01234567890123456789012345")))
        return F.substring(written, F.lit(1), F.least(length, F.lit(_ORDINARY_LENGTH)))

    return F.transform(F.sequence(F.lit(0), F.lit(_ORDINARY - 1)), make)


def _reported_below(found: DataFrame) -> dict[str, int]:
    """For each encoding and length class, the step below which strings are reported as random.

    The widest limit at which the ordinary strings expected among the reported
    ones stay within the rate of false reports.  The table has a bounded
    number of rows.
    """
    steps = found.select(F.explode("long").alias("span")).select("span.family", F.posexplode("span.steps").alias("place", "step"))
    counts = (steps.groupBy("family", "step")
              .agg(F.count_if(F.col("place") == 0).alias("real"), F.count_if(F.col("place") > 0).alias("made")).collect())
    limits = {}
    for family in {row.family for row in counts}:
        rows = [row for row in counts if row.family == family]
        strings, made = sum(row.real for row in rows), sum(row.made for row in rows)
        limits[family] = 0
        for limit in range(1, _STEPS + 2):
            reported = sum(row.real for row in rows if row.step < limit)
            ordinary = strings * (1 + sum(row.made for row in rows if row.step < limit)) / (1 + made)
            if ordinary <= _FALSE_REPORTS * reported:
                limits[family] = limit
    return limits


def find(docs: DataFrame) -> DataFrame:
    """doc_id and `spans` of each whole text: kind, start and end (in characters, end exclusive), by start, then kind.

    NULL and empty texts have none.  A long string inside a named form is not
    reported again.  Repeated rows give repeated results.
    """
    def kind(number: int, spans: Column) -> Column:
        return F.transform(F.coalesce(spans, F.array().cast("array<struct<start:int,end:int,match:string>>")),
                           lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))

    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(_matches(text, _ASSIGN), lambda s: F.length(F.regexp_extract(s["match"], _ASSIGN, 1)) >= 8)
    named = F.concat(kind(0, assigned), kind(1, _matches(text, _ACCESS)), kind(2, _matches(text, _HEX)))
    long = F.transform(_matches(text, _LONG), lambda s: s.withField("encoding", _encoding(s["match"])))
    words = F.when(text.rlike(_LONG), F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))).otherwise(F.array().cast("array<string>"))
    alphabets = F.create_map(*[F.lit(part) for item in _ALPHABETS.items() for part in item])

    def judge(parts: Column) -> Column:
        def one(s: Column) -> Column:
            strings = F.concat(F.array(s["match"]), _ordinary(parts["words"], s["encoding"], F.length(s["match"]), s["start"]))
            steps = _bound(F.element_at(alphabets, s["encoding"]), lambda alphabet: F.transform(
                strings, lambda string: _step(randomness(string, alphabet))))
            return F.struct(s["start"].alias("start"), s["end"].alias("end"),
                            F.concat_ws(" ", s["encoding"], _length_class(s["match"])).alias("family"), steps.alias("steps"))

        free = F.filter(parts["long"], lambda s: s["encoding"].isNotNull() & ~F.exists(
            parts["named"], lambda n: (n["start"] < s["end"]) & (s["start"] < n["end"])))
        return F.struct(parts["named"].alias("named"), F.transform(free, one).alias("long"))

    parts = F.struct(named.alias("named"), long.alias("long"), words.alias("words"))
    found = docs.select("doc_id", _bound(parts, judge).alias("found")).select("doc_id", "found.*").checkpoint()
    limits = _reported_below(found)

    def limit(family: Column) -> Column:
        return reduce(lambda rest, item: F.when(family == item[0], F.lit(item[1])).otherwise(rest), limits.items(), F.lit(0))

    more = F.transform(F.filter("long", lambda s: F.get(s["steps"], F.lit(0)) < limit(s["family"])),
                       lambda s: F.struct(s["start"].alias("start"), F.lit(3).alias("kind"), s["end"].alias("end")))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat("named", F.coalesce(more, F.array().cast("array<struct<start:int,kind:int,end:int>>")))),
                        lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", spans.alias("spans"))
