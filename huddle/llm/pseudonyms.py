"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates are permuted with a keyed Feistel network inside their format: a card number
stays a card number with a right check digit, a date a date, an address four octets, and a phone
number keeps its country code. Equal values get equal pseudonyms everywhere, so documents stay
linked, and only the key's holder can undo them. Card numbers need known first digits, a usual grouping
and a right check digit, and dates must be days of the calendar; tables of numbers, order numbers, times
and the like stay as they are. Mail addresses and secret tokens, which have no
such order, are replaced by keyed digests of the same kind.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
KEY_SETTING = "spark.huddle.pseudonym.key"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
MAIL = r"(?<![\w\p{L}\p{M}.+-])[\w\p{L}\p{M}.+-]++@[\w\p{L}\p{M}-]++(?:\.[\w\p{L}\p{M}-]++)++"
SECRET = r"(?<![0-9A-Za-z])(?=[a-fA-F]*\d)(?=\d*[a-fA-F])[0-9a-fA-F]{25,64}(?![0-9A-Za-z])"
ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
#: Day or month first, such as 12.03.1985, 12/3/1985 or 12-03-1985.
SHORT_DATE = rf"(?<![\d./-])(?:{'|'.join(rf'{_DAY}{mark}{_DAY}{mark}' for mark in ('[.]', '/', '-'))})(?:19|20)\d\d(?![\d/-]|\.\d)"
_GAP = rf"(?:[ .()/-]{{1,2}}(?!{DATE}|{SHORT_DATE}))?"
#: A plus sign and 8 to 15 digits in any groups; French and Spanish numbers have 9 after the country code.
ABROAD = rf"(?<![\w+])\+(?:3[34](?:{_GAP}\d){{9}}|[1-9](?:{_GAP}\d){{7,14}})(?!\d)"
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_BARE = r"(?:\d{1,3} ?)?\d{3} \d{3} \d{4}"
#: Ten digits in three groups; with blanks alone, no more numbers may stand beside, as in a table.
PHONE = rf"(?<![\w+])(?!{_BARE} \d|(?<=\d ){_BARE}(?!\d))\+?\d{{0,3}}[ .-]?\(?\d{{3}}\)?[ .-]\d{{3}}[ .-]\d{{4}}(?!\d)"
NATIONAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
#: 4-4-4-4 digits with no further group of four beside; 4-6-5 and 4-6-4 with no digits beside.
_FOURS = "|".join(rf"\d{{4}}(?:{gap}\d{{4}}){{3}}" for gap in " -")
_SIXES = "|".join(rf"3\d{{3}}{gap}\d{{6}}{gap}\d{{4,5}}" for gap in " -")
_GROUPED = rf"(?<!(?<!\d)\d{{4}}[ -])(?:{_FOURS})(?![ -]\d{{4}}(?!\d))|(?<!\d[ -])(?:{_SIXES})(?![ -]\d)"
#: 13 to 19 digits in one or in groups, with the first digits of the card networks.
CARD = rf"(?<![\d.])(?=4|2[2-7]|3[04-8]|5[0-8]|6)(?:\d{{13,19}}+|{_GROUPED})(?!\d)"
VALUE = "|".join([MAIL, SECRET, ADDRESS, DATE, SHORT_DATE, NATIONAL, CARD, PHONE, ABROAD])


def _feistel(left: Column, right: Column, n_left: Column, n_right: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs below (n_left, n_right), as a struct of ``a`` and ``b``."""

    def draw(i: Column, half: Column, n: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), n_left, n_right, i, half), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("long") % n

    def step(state: Column, i: Column) -> Column:
        a = (state["a"] + draw(i, state["b"], n_left)) % n_left
        return F.transform(F.array(a), lambda x: F.struct(x.alias("a"), ((state["b"] + draw(i, x, n_right)) % n_right).alias("b")))[0]

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Two to 36 digits permuted among those of the same length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    powers = [F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long") for n in (half, rest)]
    pair = _feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), *powers, key, kind)
    return _let(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), half, F.lit("0")), F.lpad(p["b"].cast("string"), rest, F.lit("0"))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _luhn_sum(digits: Column) -> Column:
    """The check sum of digits that a check digit will follow."""
    length = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, length - i + 1, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), length), F.lit(0), add)


def _card(digits: Column, key: str) -> Column:
    """A card number of the same length, with a right check digit."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    return _let(_permuted_digits(body, key, "number"), lambda b: F.concat(b, ((10 - _luhn_sum(b) % 10) % 10).cast("string")))


def _is_card(digits: Column) -> Column:
    """Whether digits have a card number's length and a right check digit."""
    body, last = F.substring(digits, F.lit(1), F.length(digits) - 1), F.right(digits, F.lit(1)).cast("int")
    return F.length(digits).between(13, 19) & ((_luhn_sum(body) + last) % 10 == 0)


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in order."""

    def char(i: Column) -> Column:
        passed = F.length(F.regexp_replace(F.substring(form, F.lit(1), i), r"\D", ""))
        here = F.substring(form, i, F.lit(1))
        return F.when(here.rlike(r"\d"), F.substring(digits, passed, F.lit(1))).otherwise(here)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), char), "")


def _date(value: Column, key: str) -> Column:
    """A day permuted among the 17 * 4297 days from 1900 to 2099, written like ``value``; null for what is no day.

    A short date is read day first, or month first where only that is a day.
    """
    short = F.regexp_replace(value, r"\D", "/")
    day_first, month_first = (F.try_to_timestamp(short, F.lit(form)) for form in ("d/M/yyyy", "M/d/yyyy"))
    date = F.when(value.rlike(r"^\d{4}"), F.try_to_timestamp(value, F.lit("yyyy-MM-dd"))).otherwise(F.coalesce(day_first, month_first))
    mark, wide = F.regexp_extract(value, r"\D", 0), F.length(value) == 10

    def written(new: Column) -> Column:
        day, month = (F.when(wide, F.date_format(new, two)).otherwise(F.date_format(new, one)) for two, one in (("dd", "d"), ("MM", "M")))
        first, second = F.when(day_first.isNull(), month).otherwise(day), F.when(day_first.isNull(), day).otherwise(month)
        return F.when(value.rlike(r"^\d{4}"), new.cast("string")).otherwise(F.concat(first, mark, second, mark, F.year(new).cast("string")))

    def moved(day: Column) -> Column:
        pair = _feistel(F.floor(day / 4297), day % 4297, F.lit(17), F.lit(4297), key, "date")
        return _let(pair, lambda p: F.date_add(F.lit("1900-01-01").cast("date"), (p["a"] * 4297 + p["b"]).cast("int")))

    return _let(_let(F.datediff(date, F.lit("1900-01-01").cast("date")), moved), lambda new: F.when(new.isNotNull(), written(new)))


def _address(value: Column, key: str) -> Column:
    a, b, c, d = (F.split(value, r"\.")[i].cast("int") for i in range(4))
    pair = _feistel(a * 256 + b, c * 256 + d, F.lit(65536), F.lit(65536), key, "address")
    return _let(pair, lambda p: F.concat_ws(".", *[f.cast("string") for h in (p["a"], p["b"]) for f in (F.floor(h / 256), h % 256)]))


def pseudonym(value: Column, key: str) -> Column:
    """What replaces one match of ``VALUE``, as ``text``, and the number ``n`` of personal values in it."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 512)
    digits = _digits(value)
    phone = F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), _permuted_digits(F.right(digits, F.lit(10)), key, "phone"))

    country = F.regexp_extract(digits, COUNTRY, 0)
    abroad = F.concat(country, _permuted_digits(F.substring(digits, F.length(country) + 1, F.length(digits)), key, "abroad"))

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    def one(new: Column) -> Column:
        return F.struct(F.coalesce(new, value).alias("text"), new.isNotNull().cast("int").alias("n"))

    return (
        F.when(value.contains("@"), one(F.concat(F.lit("user."), F.substring(digest, 1, 16), F.lit("@example.com"))))
        .when(whole(SECRET), one(F.substring(digest, F.lit(1), F.length(value))))
        .when(whole(ADDRESS), one(_address(value, key)))
        .when(whole(f"{DATE}|{SHORT_DATE}"), _let(_date(value, key), one))
        .when(whole(NATIONAL), one(_refilled(value, _permuted_digits(digits, key, "national"))))
        .when(whole(CARD), one(F.when(_is_card(digits), _refilled(value, _card(digits, key)))))
        .when(whole(PHONE), one(_refilled(value, phone)))
        .otherwise(one(_refilled(value, abroad)))
    )


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every value in ``text`` replaced, ``n_values`` counting them.

    Texts without any stay as they are; a null text stays null, with 0 values. A column of ``docs``
    named ``n_values`` is replaced.
    """
    text, pattern = F.col("text"), F.lit(VALUE)
    found = F.when(text.rlike(r"[0-9@]"), F.regexp_extract_all(text, pattern, F.lit(0)))
    name = "found"
    while name in docs.columns:
        name += "_"
    rows = docs.withColumn(name, F.transform(found, lambda v: pseudonym(v, key)))
    between = F.split(text, VALUE, -1)
    new = F.array_join(F.zip_with(between, name, lambda a, b: F.concat(a, F.coalesce(b["text"], F.lit("")))), "")
    count = F.coalesce(F.aggregate(name, F.lit(0).cast("long"), lambda n, v: n + v["n"]), F.lit(0))
    return rows.withColumns({"text": F.when(count > 0, new).otherwise(text), "n_values": count.cast("long")}).drop(name)


def secret_key(spark: SparkSession) -> str:
    """The key in the session's setting ``spark.huddle.pseudonym.key``; without one, a new secret key.

    Pseudonyms of a new key are linked within one run, and nobody can undo them.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal values replaced, and how many there were."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymised(docs, secret_key(spark))
