"""Replace personal numbers, dates, addresses and secrets by keyed pseudonyms in their format.

Numbers and dates are validated (Luhn digit of cards, octets of IP addresses, ranges of
social security numbers, calendar dates), then permuted by a keyed Feistel network within
the valid values of their format: equal values get equal pseudonyms in every document,
different ones stay different, and punctuation stays. E-mail addresses and secrets become
keyed letters and digits of the same length. Text that fails validation is left alone. Cards
are also found next to other numbers, such as a count before or a security code after them.

A null text stays null; other columns and repeated rows are untouched. The key is a secret of
the caller: the same key links documents of different runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countersnap.llm.common import free_name, let, table

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0\d|1[0-2])-[0-3]\d(?![\d-])"
SSN = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
# Numbers in a row, up to the next value of another kind; cards are looked for among them.
NUMBER = r"\d{1,19}+(?![A-Za-z0-9])"
CARD = (
    rf"(?<![A-Za-z0-9])(?=\d(?:[ -]?\d){{12}}){NUMBER}"
    rf"(?:[ -](?!{'|'.join((EMAIL, DATE, SSN, IP, PHONE))}){NUMBER})*+"
)
USUAL_CARD = r"^[ -]?(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})$"
ANY_CARD = r"^(?:[ -]?\d){13,19}$"
SECRET = (
    r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}"
    r"|sk-[A-Za-z0-9_-]{20,}+)(?![A-Za-z0-9])"
)
PRIVATE = "|".join((EMAIL, DATE, SSN, IP, PHONE, CARD, SECRET))

# Dates from 1900 on are permuted among 270 * 270 days, that is, up to August 2099.
FIRST_DAY, DAYS = "1900-01-01", 270


def feistel(left: Column, right: Column, lefts: Column, rights: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs (left < lefts, right < rights), as a struct (l, r)."""

    def added(value: Column, other: Column, size: Column, turn: Column) -> Column:
        told = F.concat_ws("|", F.lit(key), F.lit(kind), lefts, rights, turn, other)
        drawn = F.conv(F.substring(F.sha2(told.cast("binary"), 256), 1, 15), 16, 10).cast("long")
        return (value + drawn % size) % size

    def turned(s: Column, turn: Column) -> Column:
        return F.when(
            turn % 2 == 0,
            F.struct(added(s["l"], s["r"], lefts, turn).alias("l"), s["r"].alias("r")),
        ).otherwise(F.struct(s["l"].alias("l"), added(s["r"], s["l"], rights, turn).alias("r")))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turned)


def _digits(number: Column, key: str, kind: str) -> Column:
    """A number of 2 to 36 digits, permuted among those of its length."""
    n = F.length(number)
    a = F.floor(n / 2).cast("int")
    size = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    pair = feistel(
        F.substring(number, F.lit(1), a).cast("long"), F.substring(number, a + 1, n).cast("long"),
        size(a), size(n - a), key, kind,
    )
    return let(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), a, "0"),
                                         F.lpad(p["r"].cast("string"), n - a, "0")))


def _bare(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _formatted(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    def char(i: Column) -> Column:
        c = F.substring(value, i, F.lit(1))
        nth = F.length(_bare(F.substring(value, F.lit(1), i)))
        return F.when(c.rlike(r"\d"), F.substring(digits, nth, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), char), "")


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum modulo 10; 0 for a valid number."""
    def value(i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (i % 2 + 1)
        return d - F.when(d > 9, 9).otherwise(0)

    doubled = F.transform(F.sequence(F.lit(0), F.length(digits) - 1), value)
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10


def _valid_card(value: Column, pattern: str = ANY_CARD) -> Column:
    return value.rlike(pattern) & (luhn_sum(_bare(value)) == 0)


def _card_pieces(run: Column) -> Column:
    """Numbers in a row, cut before and after each valid card.

    A card in one of the usual groupings goes before others that overlap with it.
    """
    def cut(parts: Column) -> Column:
        n = F.size(parts)
        joined = lambda i, end: F.array_join(F.slice(parts, i, end - i), "")

        def ends(pattern: str) -> Column:
            """For each number, where a card that begins there ends (null: none does)."""
            after = lambda i: F.sequence(i + 1, F.least(i + 19, n + 1))
            return F.transform(F.sequence(F.lit(1), n), lambda i: F.get(
                F.filter(after(i), lambda end: _valid_card(joined(i, end), pattern)), F.lit(0)))

        def cuts(usual: Column, other: Column) -> Column:
            def add(state: Column, i: Column) -> Column:
                end = F.element_at(other, i)
                free = ~F.exists(F.slice(usual, i + 1, end - i - 1), lambda e: e.isNotNull())
                end = F.coalesce(F.element_at(usual, i), F.when(end.isNotNull() & free, end))
                return F.when(
                    (i >= state["next"]) & end.isNotNull(),
                    F.struct(end.alias("next"), F.concat(state["cuts"], F.array(i, end)).alias("cuts")),
                ).otherwise(state)

            start = F.struct(F.lit(1).alias("next"), F.array(F.lit(1)).alias("cuts"))
            return F.concat(F.aggregate(F.sequence(F.lit(1), n), start, add)["cuts"], F.array(n + 1))

        def pieces(at: Column) -> Column:
            return F.transform(F.sequence(F.lit(1), F.size(at) - 1), lambda k: joined(F.element_at(at, k), F.element_at(at, k + 1)))

        return let(ends(USUAL_CARD), lambda usual: let(ends(ANY_CARD), lambda other: let(cuts(usual, other), pieces)))

    alone = _valid_card(run) | ~run.rlike("[ -]")
    return F.when(alone, F.array(run)).otherwise(let(F.regexp_extract_all(run, F.lit(r"[ -]?\d+"), F.lit(0)), cut))


def _cards(run: Column, key: str) -> Column:
    return F.array_join(F.transform(_card_pieces(run), lambda piece: _card(piece, key)), "")


def _card(value: Column, key: str) -> Column:
    """The first digit (the kind of card) stays, the last one makes the number valid."""
    def permuted(digits: Column) -> Column:
        body = F.concat(
            F.substring(digits, F.lit(1), F.lit(1)),
            _digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card"),
        )
        checked = let(
            body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0")))) % 10).cast("string"))
        )
        return F.when(_valid_card(digits), let(checked, lambda d: _formatted(value, d))).otherwise(value)

    return let(_bare(value), permuted)


def _phone(value: Column, key: str) -> Column:
    """The last ten digits are permuted, a country code stays."""
    def permuted(digits: Column) -> Column:
        code = F.length(digits) - 10
        new = F.concat(F.substring(digits, F.lit(1), code), _digits(F.substring(digits, code + 1, F.lit(10)), key, "phone"))
        return let(new, lambda d: _formatted(value, d))

    return let(_bare(value), permuted)


def _ip(value: Column, key: str) -> Column:
    part = lambda p, i: F.element_at(p, i).cast("long")

    def permuted(parts: Column) -> Column:
        half = F.lit(65536)
        pair = feistel(part(parts, 1) * 256 + part(parts, 2), part(parts, 3) * 256 + part(parts, 4), half, half, key, "ip")
        return let(pair, lambda p: F.concat_ws(
            ".", *[x for side in ("l", "r") for x in (F.shiftright(p[side], 8), p[side] % 256)]))

    return let(
        F.split(value, r"\."),
        lambda p: F.when(F.forall(p, lambda x: x.cast("int") <= 255), permuted(p)).otherwise(value),
    )


def _ssn(value: Column, key: str) -> Column:
    """Areas 001 to 899 but 666, groups 01 to 99, serials 0001 to 9999."""
    area, group, serial = (F.substring(value, a, n).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    valid = (area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0)
    index = area - 1 - F.when(area > 666, 1).otherwise(0)
    pair = feistel(index * 99 + group - 1, serial - 1, F.lit(898 * 99), F.lit(9999), key, "ssn")

    def text(p: Column) -> Column:
        at = F.floor(p["l"] / 99)
        new = at + 1 + F.when(at >= 665, 1).otherwise(0)
        return F.concat_ws("-", *[F.lpad(x.cast("string"), n, "0") for x, n in
                                  ((new, 3), (p["l"] % 99 + 1, 2), (p["r"] + 1, 4))])

    return F.when(valid, let(pair, text)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    def permuted(day: Column) -> Column:
        size = F.lit(DAYS)
        pair = feistel(F.floor(day / DAYS), day % DAYS, size, size, key, "date")
        new = let(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["l"] * DAYS + p["r"]).cast("int")))
        return F.when(day.between(0, DAYS * DAYS - 1), new.cast("string")).otherwise(value)

    return let(F.date_diff(F.try_to_date(value), F.lit(FIRST_DAY).cast("date")), permuted)


def _drawn(value: Column, key: str, kind: str) -> Column:
    """128 keyed hexadecimal digits for a value."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), value).cast("binary"), 512)


def _email(value: Column, key: str) -> Column:
    """Keyed letters for the name and the domain; the last label and all lengths stay."""
    letters = F.translate(_drawn(F.lower(value), key, "email"), "0123456789", "ghijklmnop")
    end = F.length(F.substring_index(value, ".", -1)) + 1
    name = F.length(F.substring_index(value, "@", 1))
    domain = F.length(value) - name - 1 - end
    long = F.repeat(letters, 6)
    return F.concat(F.substring(long, F.lit(1), name), F.lit("@"), F.substring(long, name + 1, domain),
                    F.substring(value, F.length(value) - end + 1, end))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(F.contains(value, F.lit("@")), _email(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(SSN), _ssn(value, key))
        .when(whole(IP), _ip(value, key))
        .when(whole(PHONE), _phone(value, key))
        .when(whole(rf"{NUMBER}(?:[ -]{NUMBER})*+"), _cards(value, key))
        .otherwise(let(F.length(value), lambda n: F.substring(
            F.repeat(_drawn(value, key, "secret"), (n / 128).cast("int") + 1), F.lit(1), n)))
    )


def pseudonymize(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with private values in ``text`` replaced; ``count`` names a column for how many
    values changed (it replaces a column of that name)."""
    found = F.regexp_extract_all(F.col(text), F.lit(PRIVATE), F.lit(0))

    def replaced(old: Column) -> Column:
        between = F.split(F.col(text), PRIVATE, -1)
        new = F.transform(old, lambda v: pseudonym(v, key))
        return let(new, lambda n: F.struct(
            F.array_join(F.zip_with(between, n, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "").alias("text"),
            F.size(F.filter(F.zip_with(old, n, lambda a, b: a != b), lambda c: c)).cast("long").alias("n"),
        ))

    private = F.when(F.col(text).rlike(PRIVATE), let(found, replaced)).otherwise(
        F.struct(F.col(text).alias("text"), F.lit(0).cast("long").alias("n"))
    )
    new = free_name(docs, "private")
    columns = {text: F.col(new)["text"]} | ({count: F.col(new)["n"]} if count else {})
    return docs.withColumn(new, private).withColumns(columns).drop(new)


def pseudonymized_documents(spark: SparkSession, folder: str, key: str = "documents") -> DataFrame:
    """Every document's text with its private values replaced, and how many there were."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(docs, key, count="n_replaced")
