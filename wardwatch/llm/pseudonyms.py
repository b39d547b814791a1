"""Format-preserving pseudonyms for personal data, with DataFrame functions only.

Numbers and dates that are valid in their format are permuted inside it by a
Feistel network with a secret key: every value has exactly one pseudonym, of the
same format and valid again, so equal values stay linked across documents and the
owner of the key can invert them.  E-mail names and access keys have no numeric
format; they get keyed letters and digits of the same shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.sources.tables import read_table

ROUNDS = 8
FIRST_DAY, DAY_BLOCKS = "1900-01-01", (250, 292)  # 73,000 days, up to 2099-11-12

# Country calling codes; no code begins with another one.
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS, DATE = rf"{BYTE}(?:\.{BYTE}){{3}}", r"(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})"
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "address": rf"(?<![\w.]){ADDRESS}(?!\.?\w)",
    # North American numbers, and others of up to 15 digits after a plus sign; an address or date that follows is not part of them
    "phone": r"(?:(?<![\w(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w)|(?<![\w+])\+(?:1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\w)|"
             rf"(?!1){COUNTRY}(?:(?! (?:{ADDRESS}|{DATE}))[ ()./-]{{0,2}}\d){{4,13}}(?![./-]?\w)))",
    "date": rf"(?<![\w/-]){DATE}(?![\w/-])",
    "card": r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)",
    "secret": r"(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{16}|(?=\d*[A-Fa-f])(?=[A-Fa-f]*\d)[0-9A-Fa-f]{16,64})(?![0-9A-Za-z])",
}
ANY = "|".join(PATTERNS.values())


def _permuted(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str | Column) -> Column:
    """A keyed permutation of the pairs ``(left, right)`` below ``sizes``, as a struct ``(a, b)``."""
    def turn(state: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i, state.b, state.size_a, state.size_b).cast("binary"), 256)
        added = F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")
        return F.struct(state.b.alias("a"), F.pmod(state.a + added, state.size_a).alias("b"),
                        state.size_b.alias("size_a"), state.size_a.alias("size_b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"),
                     sizes[0].cast("long").alias("size_a"), sizes[1].cast("long").alias("size_b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _padded(number: Column, width: Column) -> Column:
    return F.lpad(number.cast("string"), width, F.lit("0"))


def _refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced by ``digits``, in order."""
    def character(c: Column, i: Column) -> Column:
        nth = F.length(_digits(text.substr(F.lit(1), i + 1)))
        return F.when(c.between("0", "9"), digits.substr(nth, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), character), "")


def _check_digit(body: Column) -> Column:
    """The last digit that makes a card number valid."""
    def weighted(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(F.split(F.reverse(body), ""), weighted), F.lit(0), lambda a, b: a + b)
    return F.pmod(-total, F.lit(10)).cast("string")


def _card(text: Column, key: str) -> Column:
    def known(digits: Column) -> Column:
        body, half = digits.substr(F.lit(1), F.length(digits) - 1), F.floor((F.length(digits) - 1) / 2).cast("int")
        rest = F.length(body) - half
        sizes = F.pow(F.lit(10), half), F.pow(F.lit(10), rest)
        moved = _permuted(body.substr(F.lit(1), half), body.substr(half + 1, rest), sizes, key, "card")
        joined = _with(moved, lambda m: F.concat(_padded(m.a, half), _padded(m.b, rest)))
        valid = digits.substr(F.length(digits), F.lit(1)) == _check_digit(body)
        return F.when(valid, _with(joined, lambda b: _refilled(text, F.concat(b, _check_digit(b))))).otherwise(text)

    return _with(_digits(text), known)


def _north_american(digits: Column, key: str) -> Column:
    """Ten digits permuted; numbers in use, with area code and exchange from 200 on, stay among themselves."""
    area, rest = digits.substr(1, 3).cast("long"), digits.substr(4, 7).cast("long")
    first_area, areas = F.when(area < 200, 0).otherwise(200), F.when(area < 200, 200).otherwise(800)
    first_rest = F.when((area < 200) | (rest < 2_000_000), 0).otherwise(2_000_000)
    rests = F.when(area < 200, 10_000_000).when(rest < 2_000_000, 2_000_000).otherwise(8_000_000)
    moved = _permuted(area - first_area, rest - first_rest, (areas, rests), key, "phone")
    return _with(moved, lambda m: F.concat(_padded(m.a + first_area, F.lit(3)), _padded(m.b + first_rest, F.lit(7))))


def _phone(text: Column, key: str) -> Column:
    """The country code stays, and a North American number has the same pseudonym with and without it."""
    def known(digits: Column) -> Column:
        code = F.when(text.startswith("+"), F.regexp_extract(digits, f"^{COUNTRY}", 0)).otherwise("")
        return _with(code, lambda c: _refilled(text, F.concat(c, national(c, digits.substr(F.length(c) + 1, F.length(digits))))))

    def national(code: Column, digits: Column) -> Column:
        half = F.floor(F.length(digits) / 2).cast("int")
        rest = F.length(digits) - half
        moved = _permuted(digits.substr(F.lit(1), half), digits.substr(half + 1, rest), (F.pow(F.lit(10), half), F.pow(F.lit(10), rest)),
                          key, F.concat(F.lit("phone"), code))
        return F.when(code.isin("", "1"), _north_american(digits, key)).otherwise(
            _with(moved, lambda m: F.concat(_padded(m.a, half), _padded(m.b, rest))))

    return _with(_digits(text), known)


def _address(text: Column, key: str) -> Column:
    def known(parts: Column) -> Column:
        high, low = (F.get(parts, F.lit(i)).cast("long") * 256 + F.get(parts, F.lit(i + 1)).cast("long") for i in (0, 2))
        moved = _permuted(high, low, (F.lit(65_536), F.lit(65_536)), key, "address")
        return _with(moved, lambda m: F.concat_ws(".", F.shiftright(m.a, 8), m.a % 256, F.shiftright(m.b, 8), m.b % 256))

    return _with(F.split(text, r"\."), known)


def _date(text: Column, key: str) -> Column:
    def known(day: Column) -> Column:
        count = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        blocks, days = DAY_BLOCKS
        moved = _permuted(F.floor(count / days), F.pmod(count, F.lit(days)), (F.lit(blocks), F.lit(days)), key, "date")
        new = _with(moved, lambda m: F.date_add(F.lit(FIRST_DAY).cast("date"), (m.a * days + m.b).cast("int")))
        written = F.when(text.contains("/"), F.date_format(new, "MM/dd/yyyy")).otherwise(F.date_format(new, "yyyy-MM-dd"))
        return F.when(count.between(0, blocks * days - 1), written).otherwise(text)

    return _with(F.regexp_replace(text, r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2").try_cast("date"), known)


def _same_shape(text: Column, key: str) -> Column:
    """Keyed letters and digits in place of those of ``text``; hexadecimal stays hexadecimal."""
    letters = F.when(text.rlike("^(?:[0-9a-f]+|[0-9A-Fa-f]{16,})$"), 6).otherwise(26)

    def known(digest: Column) -> Column:
        def character(c: Column, i: Column) -> Column:
            drawn = F.conv(digest.substr(F.pmod(i * 2, F.lit(126)) + 1, F.lit(3)), 16, 10).cast("int")
            return (F.when(c.between("0", "9"), (drawn % 10).cast("string"))
                    .when(c.between("a", "z"), F.char(97 + drawn % letters))
                    .when(c.between("A", "Z"), F.char(65 + drawn % letters)).otherwise(c))

        return F.array_join(F.transform(F.split(text, ""), character), "")

    return _with(F.sha2(F.concat_ws("|", F.lit(key), text).cast("binary"), 512), known)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ``ANY``; a value that is not valid in its format stays."""
    def whole(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    return (F.when(value.contains("@"), F.concat(_same_shape(F.substring_index(value, "@", 1), key), F.lit("@"),
                                                 F.substring_index(value, "@", -1)))
            .when(whole("address"), _address(value, key)).when(whole("phone"), _phone(value, key))
            .when(whole("date"), _date(value, key)).when(whole("card"), _card(value, key))
            .otherwise(F.concat(F.when(value.startswith("AKIA"), "AKIA").otherwise(""),
                                _same_shape(F.regexp_replace(value, "^AKIA", ""), key))))


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the number of replaced values in ``n_replaced``.

    Recognised are e-mail addresses, IPv4 addresses, phone numbers in North
    American form or with a plus sign and country code, dates from 1900 to 2099, payment card numbers with a right check digit, and
    access keys.  The same ``key`` gives the same pseudonyms in every run and
    document.  Null and empty texts stay as they are, with 0 values.
    """
    others = [c for c in docs.columns if c not in ("text", "n_replaced")]
    found = F.coalesce(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), F.array().cast("array<string>"))
    rows = docs.select(F.struct(F.lit(0), *others).alias("others"), "text", F.explode(F.array(found)).alias("found_values"))
    rows = rows.withColumn("new_values", F.transform("found_values", lambda value: pseudonym(value, key)))
    between = F.split("text", ANY, -1)
    text = F.array_join(F.flatten(F.zip_with(between, "new_values", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(F.arrays_zip("found_values", "new_values"), lambda v: v.found_values != v.new_values))
    text = F.when(F.size("found_values") > 0, text).otherwise(F.col("text"))
    return rows.select(*[F.col("others")[c].alias(c) for c in others], text.alias("text"),
                       changed.alias("n_replaced"))


def pseudonym_report(spark: SparkSession, data_dir: str, key: str = "replace this key by a secret one") -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return with_pseudonyms(read_table(spark, data_dir, "documents"), key).select("doc_id", "n_replaced", "text")
