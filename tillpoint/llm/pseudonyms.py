"""Personal data replaced by format-preserving pseudonyms.

Payment cards, phone numbers, social security numbers, IPv4 addresses and
dates that pass their validity rules, and e-mail addresses and access keys,
are read as a sequence of symbols, each with its own number of values.  A keyed
Feistel network permutes the sequence: in each round every other symbol is
shifted by a keyed digest of the symbols in between.  The result has the same
form and validity, the mapping is one-to-one, and equal values get equal
pseudonyms in every document, so records stay linked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.common import bind, read_documents

ROUNDS = 6
KEY = "change-me"  # only fits trials; real runs pass a secret of their own

# What each kind of value looks like.  Where several fit, the first counts.
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ACCESS_KEY = r"AKIA[0-9A-Z]{16}"
PASSWORD = r"(?:password|passwd|secret|api_key)=[A-Za-z0-9!@#$%^&*_+-]+"
SECRET_KEY = r"[0-9a-f]{40}"
ADDRESS = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
PHONE = r"(?:\+1[ .-]?|1[ .-])?(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-])[2-9]\d{2}[ .-]\d{4}"
CARD = r"\d(?:[ -]?\d){12,18}"
# What may not stand before and after each kind.  No value starts or ends inside a word or number, but signs
# may join it to other text, as in URLs, ranges and file names, unless they would make it part of a longer number.
LETTERS = "[A-Za-z0-9]"
JOINED = r"(?<!\d[.-])", rf"(?!{LETTERS}|[.-]\d)"
KINDS = (
    ("", EMAIL, "(?![A-Za-z0-9-])"),
    ("", ACCESS_KEY, f"(?!{LETTERS})"),
    ("", PASSWORD, "(?![A-Za-z0-9!@#$%^&*_+-])"),
    ("", SECRET_KEY, f"(?!{LETTERS})"),
    (r"(?<!\d\.)", ADDRESS, rf"(?!{LETTERS}|\.\d)"),
    ("", DATE, rf"(?!(?![Tt]\d|Z\b){LETTERS})"),  # a time or zone may follow
    (JOINED[0], SOCIAL, JOINED[1]),
    (JOINED[0], PHONE, rf"(?!(?!x\d){LETTERS}|[.-]\d)"),  # an extension may follow
    (JOINED[0], CARD, JOINED[1]),
)
ANY = f"(?<!{LETTERS})(?:" + "|".join(f"{before}(?:{kind}){after}" for before, kind, after in KINDS) + ")"

# Dates are permuted among 200 spans of 365 days from this day on, those with slashes among as many years.
FIRST_DAY, SPANS, SPAN_DAYS = "1900-01-01", 200, 365
FIRST_YEAR, YEARS = 1900, 200
PART = 64  # characters of a secret that are permuted together


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_column`` replaced.

    NULL and blank texts and texts without such data stay as they are.  Keep
    ``key`` secret: whoever holds it can undo the pseudonyms.
    """
    text = F.col(text_column)

    def rebuilt(found: Column) -> Column:
        names = F.concat(F.transform(found, lambda value: pseudonym(value, key)), F.array(F.lit("")))
        return F.array_join(F.zip_with(F.split(text, ANY, -1), names, lambda gap, name: F.concat(gap, name)), "")

    found = bind(F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1)), lambda found: F.when(F.size(found) > 0, rebuilt(found)).otherwise(text))
    # Values have a digit, an = sign or an @, but for keys, which may be all letters; most texts are done here.
    return docs.withColumn(text_column, F.when(text.rlike("[0-9@=]|AKIA|[a-f]{40}"), found).otherwise(text))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value; a value that fails its validity rules comes back unchanged."""

    def fits(pattern: str) -> Column:
        return value.rlike(rf"\A(?:{pattern})\z")

    return (
        F.when(fits(EMAIL), F.concat(_spelled(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(fits(ACCESS_KEY), F.concat(F.lit("AKIA"), _spelled(F.substring(value, 5, 16), key)))
        .when(fits(PASSWORD), F.concat(F.substring_index(value, "=", 1), F.lit("="), _secret(F.regexp_replace(value, "^[a-z_]+=", ""), key)))
        .when(fits(SECRET_KEY), _hexadecimal(value, key))
        .when(fits(ADDRESS), _address(value, key))
        .when(fits(DATE), _date(value, key))
        .when(fits(SOCIAL), _social(value, key))
        .when(fits(PHONE), _phone(value, key))
        .otherwise(_card(value, key))
    )


def permute(symbols: Column, sizes: Column, key: str | Column) -> Column:
    """A keyed one-to-one mapping of the arrays whose symbol ``i`` is below ``sizes[i]``.

    Each round shifts every other symbol by a draw that depends on the ones in
    between, which the round leaves alone; so it can be undone.
    """

    def turned(state: Column, turn: Column) -> Column:
        def shifted(seen: Column) -> Column:
            def shift(symbol: Column, i: Column) -> Column:
                digest = F.sha2(F.concat_ws("|", F.lit(key), turn, i, seen), 256)
                draw = F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")
                return F.when((i + turn) % 2 == 0, (symbol + draw) % F.get(sizes, i)).otherwise(symbol)

            return F.transform(state, shift)

        seen = F.transform(state, lambda symbol, i: F.when((i + turn) % 2 == 0, F.lit("")).otherwise(symbol.cast("string")))
        return bind(F.array_join(seen, ","), shifted)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), symbols, turned)


def _numbers(texts: Column) -> Column:
    return texts.cast("array<bigint>")


def _secret(value: Column, key: str) -> Column:
    """Secrets of any length, in parts that each have a key of their own."""
    parts = F.regexp_extract_all(value, F.lit(f"(.{{1,{PART}}})"), F.lit(1))
    own = lambda i: F.when(i == 0, F.lit(key)).otherwise(F.concat(F.lit(key), F.lit("/"), i.cast("string")))
    return F.array_join(F.transform(parts, lambda part, i: _spelled(part, own(i))), "")


def _spelled(value: Column, key: str | Column) -> Column:
    """Letters and digits permuted among their kind; other characters stay in place."""
    first = {"[0-9]": (48, 10), "[a-z]": (97, 26), "[A-Z]": (65, 26)}

    def pick(c: Column, part: int, other: Column) -> Column:
        for pattern, values in first.items():
            other = F.when(c.rlike(pattern), F.lit(values[part]).cast("bigint")).otherwise(other)
        return other

    def spelled(characters: Column) -> Column:
        start = F.transform(characters, lambda c: pick(c, 0, F.ascii(c).cast("bigint")))
        sizes = F.transform(characters, lambda c: pick(c, 1, F.lit(1).cast("bigint")))
        symbols = F.zip_with(characters, start, lambda c, low: F.ascii(c) - low)
        return F.array_join(F.zip_with(permute(symbols, sizes, key), start, lambda symbol, low: F.char(symbol + low)), "")

    return bind(F.split(value, ""), spelled)


def _hexadecimal(value: Column, key: str) -> Column:
    symbols = F.transform(F.split(value, ""), lambda c: F.conv(c, 16, 10).cast("bigint"))
    return F.array_join(F.transform(permute(symbols, _repeated(16, F.length(value)), key), lambda x: F.lower(F.hex(x))), "")


def _address(value: Column, key: str) -> Column:
    """IPv4: four numbers below 256."""
    return bind(
        _numbers(F.split(value, r"\.")),
        lambda parts: F.when(F.array_max(parts) < 256, F.array_join(permute(parts, _repeated(256, F.lit(4)), key), ".")).otherwise(value),
    )


def _date(value: Column, key: str) -> Column:
    """Real dates from 1900 to 2099, year first or last."""
    day = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("bigint")

    def renamed(day: Column) -> Column:
        parts = permute(F.array(F.floor(day / SPAN_DAYS), day % SPAN_DAYS), F.array(F.lit(SPANS).cast("bigint"), F.lit(SPAN_DAYS).cast("bigint")), key)
        return bind(parts, lambda p: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (p[0] * SPAN_DAYS + p[1]).cast("int")), "yyyy-MM-dd"))

    ordered = bind(day, lambda day: F.when(day.between(0, SPANS * SPAN_DAYS - 1), renamed(day)))
    return F.when(value.contains("-"), F.coalesce(ordered, value)).otherwise(bind(_numbers(F.split(value, "/")), lambda parts: _slashed(value, parts, key)))


def _slashed(value: Column, parts: Column, key: str) -> Column:
    """Dates with slashes, day first or month first.

    Which one it is shows if a number is above 12, so such dates are permuted among
    themselves, and those that could be either among themselves.
    """
    year = parts[2] - FIRST_YEAR
    low, high = F.least(parts[0], parts[1]), F.greatest(parts[0], parts[1])
    sizes = lambda *n: F.array(*(F.lit(x).cast("bigint") for x in n))
    two = lambda number: F.lpad(number.cast("string"), 2, "0")

    def spelled(first: Column, second: Column, years: Column) -> Column:
        return F.concat_ws("/", two(first), two(second), (years + FIRST_YEAR).cast("string"))

    def real(p: Column) -> Column:
        return p[1] + 13 <= F.dayofmonth(F.last_day(F.make_date((p[0] + FIRST_YEAR).cast("int"), (p[2] + 1).cast("int"), F.lit(1))))

    def certain(p: Column) -> Column:
        day, month = p[1] + 13, p[2] + 1
        return F.when(parts[0] > 12, spelled(day, month, p[0])).otherwise(spelled(month, day, p[0]))

    either = bind(permute(F.array(year, parts[0] - 1, parts[1] - 1), sizes(YEARS, 12, 12), key), lambda p: spelled(p[1] + 1, p[2] + 1, p[0]))
    # Going on until the result is a real date keeps the mapping one-to-one; more than a few turns don't happen.
    start = F.array(year, high - 13, low - 1)
    turned = lambda p: permute(p, sizes(YEARS, 19, 12), key)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(12)), turned(start), lambda p, _: F.when(real(p), p).otherwise(turned(p)))
    valid = year.between(0, YEARS - 1) & (low >= 1) & (low <= 12) & (high <= 31)
    return F.when(valid & (high <= 12), either).when(valid & real(start), bind(walked, certain)).otherwise(value)


def _social(value: Column, key: str) -> Column:
    """Social security numbers: area 1-899 without 666, group 1-99, serial 1-9999."""

    def renamed(parts: Column) -> Column:
        area = parts[0] - 1 - (parts[0] > 666).cast("bigint")
        sizes = F.array(*(F.lit(n).cast("bigint") for n in (898, 99, 9999)))
        return bind(
            permute(F.array(area, parts[1] - 1, parts[2] - 1), sizes, key),
            lambda p: F.format_string("%03d-%02d-%04d", p[0] + 1 + (p[0] >= 665).cast("bigint"), p[1] + 1, p[2] + 1),
        )

    valid = value.rlike(r"\A(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)")
    return F.when(valid, bind(_numbers(F.split(value, "-")), renamed)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Ten-digit numbers whose area and exchange start with 2-9; a leading +1 stays."""
    low = _numbers(F.split(F.lit("2002000000"), ""))
    sizes = F.transform(low, lambda x: 10 - x)
    digits = F.right(_digits(value), F.lit(10))
    symbols = F.zip_with(_numbers(F.split(digits, "")), low, lambda x, lowest: x - lowest)
    renamed = F.array_join(F.zip_with(permute(symbols, sizes, key), low, lambda x, lowest: x + lowest), "")
    return _laid_out(value, F.concat(F.when(F.length(_digits(value)) > 10, "1").otherwise(""), renamed))


def _card(value: Column, key: str) -> Column:
    """Card numbers of 13 to 19 digits with a right check digit, which the pseudonym gets, too."""

    def renamed(digits: Column) -> Column:
        body = F.substr(digits, F.lit(1), F.length(digits) - 1)
        body = F.array_join(permute(_numbers(F.split(body, "")), _repeated(10, F.length(body)), key), "")
        checked = bind(body, lambda body: F.concat(body, F.filter(F.split(F.lit("0123456789"), ""), lambda c: F.call_function("luhn_check", F.concat(body, c)))[0]))
        return F.when(F.call_function("luhn_check", digits), _laid_out(value, checked)).otherwise(value)

    return bind(_digits(value), renamed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _repeated(size: int, times: Column) -> Column:
    return F.array_repeat(F.lit(size).cast("bigint"), times.cast("int"))


def _laid_out(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, in order."""

    def placed(digits: Column) -> Column:
        def place(c: Column, i: Column) -> Column:
            seen = F.length(_digits(F.substr(value, F.lit(1), i + 1)))
            return F.when(c.rlike("[0-9]"), F.substr(digits, seen, F.lit(1))).otherwise(c)

        return F.array_join(F.transform(F.split(value, ""), place), "")

    return bind(digits, placed)


def private_texts(spark, data_dir):
    """All documents with personal data replaced by pseudonyms."""
    return pseudonymize(read_documents(spark, data_dir), KEY)
