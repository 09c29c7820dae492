"""Replace personal data in texts by keyed pseudonyms of the same format.

Card, bank account, phone, social security and IP numbers and dates are checked
first and then permuted inside their own format by a small Feistel cipher, so equal
values get equal pseudonyms in every document and different values stay different.
E-mail addresses, which have no fixed-size format, become addresses with a keyed
digest as the name; access keys keep their prefix and length around a digest.
Everything is built from Spark's own column functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import Tables

KEY_SETTING = "spark.tributary.pseudonymKey"

# Countries by the length of their international bank account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC",
}


def _iban_of(length: int, countries: str) -> str:
    """IBANs of one length, written in one piece or in groups of four."""
    groups, rest = divmod(length - 4, 4)
    return (rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]{{4}}){{{groups}}}"
            + (rf" ?[A-Z0-9]{{{rest}}}" if rest else "") + r"(?!\w)")


# What is looked for, first match wins: e-mail address, access key, IBAN, date, IPv4
# address, phone number, social security number, card number.  An address starts only
# where its run of characters starts, so long runs without an @ are read once.
EMAIL = r"(?<![\w.+%-])[.+%-]*+\w[\w.+%-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ACCESS_KEY = r"AKIA[A-Z0-9]{16}(?!\w)|gh[oprsu]_[A-Za-z0-9]{36}(?!\w)|sk-[A-Za-z0-9]{20,60}(?!\w)"
IBAN = rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(_iban_of(*x) for x in IBAN_COUNTRIES.items())})"
DATE = r"\d{4}-\d\d-\d\d(?![\d-])|\d\d/\d\d/\d{4}(?!\d)"
IP = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = (r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)|\+\d{2,3}(?:[ .-]?\d{2,4}){2,3}[ .-]?\d{2,4}(?!\d)"
         r"|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|\d{3}-\d{3}-\d{4}(?!\d)"
         r"|[2-9]\d\d\.[2-9]\d\d\.\d{4}(?![\d.]*\d)|[2-9]\d\d [2-9]\d\d \d{4}(?! ?\d)")
SSN = r"\d{3}-\d\d-\d{4}(?!\d)"
CARD = r"\d{4}(?:[ -]\d{4}){3}(?!\d)|\d{4}[ -]\d{6}[ -]\d{5}(?!\d)|\d{13,19}(?!\d)"
# The look-ahead spares ordinary words the patterns of numbers.
PRIVATE = rf"(?<!\w)(?:{EMAIL}|{ACCESS_KEY}|{IBAN}|(?=[\d+(])(?:{'|'.join((DATE, IP, PHONE, SSN, CARD))}))"

ROUNDS = 8
# Dates from 1900 to 2099: 17 * 4297 = 73,049 days.
FIRST_DATE, DATE_HALVES = "1900-01-01", (17, 4297)


def _digest(key: str, *parts: Column) -> Column:
    """A keyed number below 2^60."""
    text = F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts], F.lit(key))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def permute(key: str, kind: Column | str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """Feistel permutation of pairs (left, right) below (left_size, right_size), as an array of two."""
    kind = F.lit(kind) if isinstance(kind, str) else kind

    def turn(pair: Column, i: Column) -> Column:
        a = F.pmod(pair[0] + F.pmod(_digest(key, kind, i, F.lit("a"), pair[1]), left_size), left_size)
        b = lambda a: F.pmod(pair[1] + F.pmod(_digest(key, kind, i, F.lit("b"), a), right_size), right_size)
        return F.transform(F.array(a), lambda x: F.array(x, b(x)))[0]

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), F.array(left.cast("long"), right.cast("long")), turn)


def _tens(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def permute_digits(key: str, kind: str, digits: Column) -> Column:
    """Permute a string of 2 to 36 digits among all strings of its length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    pair = permute(key, F.concat(F.lit(kind), n.cast("string")), digits.substr(F.lit(1), half).cast("long"),
                   digits.substr(half + 1, n).cast("long"), _tens(half), _tens(n - half))
    return F.transform(F.array(pair), lambda p: F.concat(
        F.lpad(p[0].cast("string"), half, "0"), F.lpad(p[1].cast("string"), n - half, "0")))[0]


def _luhn(digits: Column) -> Column:
    """Sum of the Luhn check over a string of digits, the last one being the check digit."""
    n = F.length(digits)
    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda total, i: total + F.transform(
        F.array(digits.substr(i, F.lit(1)).cast("int") * F.when((n - i) % 2 == 1, 2).otherwise(1)),
        lambda d: F.when(d > 9, d - 9).otherwise(d))[0])


def _refill(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced, in order, by ``digits``; other characters stay."""
    runs = F.regexp_extract_all(found, F.lit(r"\d+|\D+"), F.lit(0))
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(runs, start, lambda done, run: F.when(
        run.rlike(r"^\d"), F.struct(F.concat(done["text"], digits.substr(done["next"], F.length(run))).alias("text"),
                                    (done["next"] + F.length(run)).alias("next"))).otherwise(
        F.struct(F.concat(done["text"], run).alias("text"), done["next"].alias("next"))), lambda done: done["text"])


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _card(key: str, found: Column, digits: Column) -> Column:
    def renewed(front: Column) -> Column:
        check = F.pmod(10 - F.pmod(_luhn(F.concat(front, F.lit("0"))), F.lit(10)), F.lit(10))
        return _refill(found, F.concat(front, check.cast("string")))

    front = digits.substr(F.lit(1), F.length(digits) - 1)
    return F.when(_luhn(digits) % 10 == 0, _let(permute_digits(key, "card", front), renewed)).otherwise(found)


def _iban(key: str, found: Column, digits: Column) -> Column:
    """Country and letters stay, the account's digits are permuted and the check digits computed anew."""
    def remainder(text: Column) -> Column:
        return F.aggregate(F.split(text, ""), F.lit(0), lambda r, c: F.when(
            c.rlike("[A-Z]"), F.pmod(r * 100 + F.ascii(c) - 55, F.lit(97))).when(
            c == "", r).otherwise(F.pmod(r * 10 + c.cast("int"), F.lit(97))))

    plain = F.regexp_replace(found, " ", "")
    account, country = plain.substr(F.lit(5), F.length(plain)), plain.substr(1, 2)

    def renewed(own: Column) -> Column:
        check = 98 - remainder(F.concat(_refill(account, own), country, F.lit("00")))
        return _refill(found, F.concat(F.lpad(check.cast("string"), 2, "0"), own))

    valid = remainder(F.concat(account, plain.substr(1, 4))) == 1
    own = digits.substr(F.lit(3), F.length(digits))
    return F.when(valid & (F.length(digits) > 3), _let(permute_digits(key, "iban", own), renewed)).otherwise(found)


def _access_key(key: str, found: Column) -> Column:
    prefix = F.regexp_extract(found, "^(?:AKIA|gh._|sk-)", 0)
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("access key"), found, F.lit(key)), 256)
    rest = digest.substr(F.lit(1), F.length(found) - F.length(prefix))
    return F.concat(prefix, F.when(prefix == "AKIA", F.upper(rest)).otherwise(rest))


def _ip(key: str, found: Column) -> Column:
    octets = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))

    def renewed(o: Column) -> Column:
        size = F.lit(65536).cast("long")
        pair = permute(key, "ip", o[0] * 256 + o[1], o[2] * 256 + o[3], size, size)
        return _let(pair, lambda p: F.concat_ws(".", *[x.cast("string") for h in (p[0], p[1])
                                                       for x in (F.shiftright(h, 8), h.bitwiseAND(255))]))

    return _let(octets, lambda o: F.when(F.array_max(o) < 256, renewed(o)).otherwise(found))


def _date(key: str, found: Column) -> Column:
    """Slashed dates are read as day/month, and as month/day where only that is a date.

    The latter are permuted again until the day is above 12, so that their
    pseudonyms too can be read in one way only and stay apart from the others.
    """
    a, b = DATE_HALVES
    date = lambda d: F.date_add(F.lit(FIRST_DATE).cast("date"), d.cast("int"))
    days = lambda layout: F.datediff(F.try_to_timestamp(found, F.lit(layout)).cast("date"), F.lit(FIRST_DATE).cast("date"))
    moved = lambda d: _let(permute(key, "date", F.floor(d / b), F.pmod(d, F.lit(b)), F.lit(a).cast("long"), F.lit(b).cast("long")),
                           lambda p: p[0] * b + p[1])
    moved_late = lambda d: F.aggregate(F.sequence(F.lit(1), F.lit(99)), d.cast("long"), lambda now, i: F.when(
        (i > 1) & (F.dayofmonth(date(now)) > 12), now).otherwise(moved(now)))

    def renewed(layout: str, move, otherwise: Column) -> Column:
        return _let(days(layout), lambda d: F.when(d.between(0, a * b - 1), F.date_format(date(move(d)), layout))
                    .when(d.isNull(), otherwise).otherwise(found))

    return F.when(found.contains("-"), renewed("yyyy-MM-dd", moved, found)).otherwise(
        renewed("dd/MM/yyyy", moved, renewed("MM/dd/yyyy", moved_late, found)))


def _ssn(key: str, found: Column, digits: Column) -> Column:
    real = ~digits.rlike(r"^(000|666|9)|^...00|0000$")
    return F.when(real, _refill(found, permute_digits(key, "ssn", digits))).otherwise(found)


def _phone(key: str, found: Column, digits: Column) -> Column:
    """The country code stays; all digits after it are permuted."""
    country = F.when(found.startswith("+1"), 1).when(found.startswith("+"), 2).otherwise(0)
    return _let(country, lambda c: _refill(found, F.concat(
        digits.substr(F.lit(1), c), permute_digits(key, "phone", digits.substr(c + 1, F.length(digits))))))


def pseudonym(key: str, found: Column) -> Column:
    """The pseudonym of one match of PRIVATE; a value that fails its check stays as it is."""
    digits = F.regexp_replace(found, r"\D", "")
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    lead, address = F.regexp_extract(found, r"^\W*", 0), F.regexp_replace(found, r"^\W+", "")
    email = F.concat(lead, F.lit("u"), F.lpad(F.lower(F.hex(_digest(key, F.lit("mail"), F.lower(address)))), 15, "0"),
                     F.lit("@example.invalid"))
    return _let(digits, lambda d: (
        F.when(found.contains("@"), email).when(whole(ACCESS_KEY), _access_key(key, found))
        .when(found.rlike("^[A-Z]"), _iban(key, found, d)).when(whole(DATE), _date(key, found)).when(whole(IP), _ip(key, found))
        .when(whole(PHONE), _phone(key, found, d)).when(whole(SSN), _ssn(key, found, d)).otherwise(_card(key, found, d))))


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``column`` replaced; all columns and rows stay.

    The same ``key`` gives the same pseudonyms, so keep it secret and reuse it
    for data that is to stay linked.  Null and empty texts stay as they are.
    """
    found = F.regexp_extract_all(F.col(f"`{column}`"), F.lit(PRIVATE), F.lit(0))
    between = F.split(F.col(f"`{column}`"), PRIVATE, -1)
    renewed = _let(between, lambda gaps: F.concat(gaps[0], F.array_join(
        F.transform(found, lambda m, i: F.concat(pseudonym(key, m), F.get(gaps, i + 1))), "")))
    return docs.withColumn(column, F.when(F.col(f"`{column}`").rlike(PRIVATE), renewed).otherwise(F.col(f"`{column}`")))


def session_key(spark: SparkSession) -> str:
    """The secret key in the setting ``spark.tributary.pseudonymKey``.

    Where it is unset, the session gets a random key, so that nobody can undo its
    pseudonyms; data written by different sessions is then not linked.
    """
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced under the session's key."""
    return pseudonymise(Tables(spark, tables_dir).documents, session_key(spark))
