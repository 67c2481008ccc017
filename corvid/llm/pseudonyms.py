"""Format-preserving pseudonyms for personal data, in SQL expressions only.

Payment card, phone and social security numbers, IPv4 addresses, dates and e-mail
names are found by pattern, validated, and permuted with a key by a Feistel network
within their own format: a card number becomes another valid card number, a date
another date.  Equal values get equal pseudonyms in every document, and different
values stay different, so records remain linkable without the original.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
_NAME = r"[\p{L}\p{N}._%+-]"
# At most 64 characters and 127 parts, as in valid addresses: work and stack depth stay bounded.
EMAIL = rf"(?<!{_NAME}){_NAME}{{1,64}}+@(?:[A-Za-z0-9-]{{1,63}}\.){{1,126}}[A-Za-z]{{2,63}}"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
_DAYS = "|".join(rf"[0-9]{{4}}{x}[0-9]{{1,2}}{x}[0-9]{{1,2}}|[0-9]{{1,2}}{x}[0-9]{{1,2}}{x}[0-9]{{4}}" for x in ("-", "/", r"\."))
DATE = rf"(?<![0-9]|[0-9][./-])(?:{_DAYS})(?![0-9]|[./-][0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
_FOURS = r"(?:[3-6][0-9]|2[2-7])[0-9]{2}(?:[ .-][0-9]{4}){3}"
CARD = rf"(?<![0-9])(?:[0-9]{{13,19}}|{_FOURS}(?:[ .-][0-9]{{1,3}})?|3[0-9]{{3}}[ .-][0-9]{{6}}[ .-][0-9]{{4,5}})(?![0-9])"
# With a country code; with an area code of three digits; with a leading 0.  A number ends
# at the first gap behind enough digits, so that a number that follows it is left alone.
PHONE = "|".join(
    (
        r"\+[0-9]{1,3}?[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{2}[ .-]?[0-9]{2}(?![0-9])",
        r"\+[1-9][0-9]{0,2}(?:[ .-]?\([0-9]{1,4}\))?(?:(?:[ .-]?[0-9]){8,12}?|(?:[ .-]?[0-9]){6,7})(?![0-9]|[.-][0-9])",
        r"(?<![0-9]|[0-9][.-])(?:1[ .-])?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]|[.-][0-9])",
        r"(?<![0-9]|[0-9][.-])(?:\(0[1-9][0-9]{0,3}\)|0[1-9][0-9]{0,3})[ .-](?:[0-9](?:[ .-]?[0-9]){6,8}?|[0-9](?:[ .-]?[0-9]){5})(?![0-9]|[.-][0-9])",
    )
)
_COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})0?"
_TRIES = 200
PATTERN = "|".join((EMAIL, ADDRESS, DATE, SOCIAL, CARD, PHONE))


def _keyed(key: str, *parts: Column) -> Column:
    """A number below 2**48 that depends on the key and all parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *[x.cast("string") for x in parts]), 256), 1, 12), 16, 10).cast("long")


def _permute_pair(key: str, left: Column, right: Column, left_size: int, right_size: int) -> Column:
    """Permute pairs of numbers below the two sizes: each round shifts one number by a
    keyed function of the other.  Returns a struct of ``a`` and ``b``."""
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))

    def step(pair: Column, i: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.struct(
            F.when(i % 2 == 1, (a + _keyed(key, i, b)) % left_size).otherwise(a).alias("a"),
            F.when(i % 2 == 0, (b + _keyed(key, i, a)) % right_size).otherwise(b).alias("b"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _shift(key: str, text: Column, by: Column, i: Column) -> Column:
    """Move each digit and ASCII letter within its own kind, by the key, the round, its
    place and the other half; leave other characters."""

    def one(character: Column, at: Column) -> Column:
        code, move = F.ascii(character), _keyed(key, i, at, by)
        moved = [F.when(character.between(low, high), F.char(ord(low) + (code - ord(low) + move) % n)) for low, high, n in (("0", "9", 10), ("a", "z", 26), ("A", "Z", 26))]
        return F.coalesce(*moved, character)

    return F.array_join(F.transform(F.split(text, ""), one), "")


def permute_text(key: str, text: Column) -> Column:
    """Permute texts among those with the same kind of character at every place."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    steps = F.sequence(F.lit(1), F.lit(ROUNDS))  # an even number: the halves end where they began
    return F.aggregate(steps, start, lambda x, i: F.struct(x["b"].alias("a"), _shift(key, x["a"], x["b"], i).alias("b")), lambda x: F.concat(x["a"], x["b"]))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _permute_within(permute: Callable[[Column], Column], value: Column, kind: Callable[[Column], Column]) -> Column:
    """Permute values among those of one kind: again until the kind is that of ``value``."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(_TRIES)), permute(value), lambda x, i: F.when(kind(x) == kind(value), x).otherwise(permute(x)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order; all else stays in place."""

    def one(character: Column, i: Column) -> Column:
        return F.when(character.between("0", "9"), F.substring(digits, F.length(_digits(F.substring(value, F.lit(1), i + 1))), F.lit(1))).otherwise(character)

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _luhn_sum(digits: Column, check: bool) -> Column:
    """The Luhn sum of digits whose last one is (or lacks) the check digit."""

    def one(digit: Column, i: Column) -> Column:
        value = digit.cast("int")
        doubled = (F.length(digits) - i) % 2 == (0 if check else 1)
        return F.when(doubled, value * 2 - F.when(value > 4, 9).otherwise(0)).otherwise(value)

    return F.aggregate(F.transform(F.split(digits, ""), one), F.lit(0), lambda total, x: total + x)


def _card(key: str, value: Column) -> Column:
    def payload(x: Column) -> Column:
        body = permute_text(key, F.substring(x, F.lit(1), F.length(x) - 1))
        return _with(body, lambda b: F.concat(b, ((10 - _luhn_sum(b, check=False) % 10) % 10).cast("string")))

    def valid(written: Column) -> Column:
        return _with(_digits(written), lambda x: F.when(_luhn_sum(x, check=True) % 10 == 0, _with(payload(x), lambda new: _refill(written, new))))

    # A short number behind four groups of four may belong to the card or not.
    first = F.substring(value, F.lit(1), F.lit(19))
    apart = F.when(value.rlike(f"^{_FOURS}[ .-]"), F.concat(valid(first), F.substring(value, F.lit(20), F.length(value))))
    return F.coalesce(apart, valid(value))


def _phone(key: str, value: Column) -> Column:
    """The country code and a leading 0 or 1 stay, so one number has one pseudonym with
    and without them."""

    def number(digits: Column) -> Column:
        kept = F.when(value.startswith("+"), F.regexp_extract(digits, _COUNTRY, 0)).otherwise(F.regexp_extract(digits, "^[01]?", 0))
        rest = F.substring(digits, F.length(kept) + 1, F.length(digits))
        return F.concat(kept, _with(rest, lambda x: _permute_within(lambda y: permute_text(key, y), x, lambda y: F.substring(y, 1, 1) > "1")))

    return _with(_with(_digits(value), number), lambda new: _refill(value, new))


def _address(key: str, value: Column) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    pair = _permute_pair(key, part[0] * 256 + part[1], part[2] * 256 + part[3], 65536, 65536)
    written = F.element_at(F.transform(F.array(pair), lambda p: F.concat_ws(".", F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256)), 1)
    return F.when(F.forall(part, lambda x: x < 256), written)


def _date(key: str, value: Column) -> Column:
    """Dates of 1900 to 2099, whose 73,049 days are 17 times 4,297.

    With the year last, the month is first before a slash and second otherwise, unless
    only the other order is a date.  Days up to the 12th stay among themselves, so the
    pseudonym is read in the same order."""
    start = F.lit("1900-01-01").cast("date")
    mark, part = F.regexp_extract(value, "[./-]", 0), F.transform(F.split(value, "[./-]"), lambda x: x.cast("int"))
    year_first = value.rlike("^[0-9]{4}")
    month_first = F.when(mark == "/", part[0] <= 12).otherwise(part[1] > 12)
    year, month, day = (F.when(year_first, part[a]).when(month_first, part[b]).otherwise(part[c]) for a, b, c in ((0, 2, 2), (1, 0, 1), (2, 1, 0)))

    def permute(x: Column) -> Column:
        pair = _permute_pair(key, F.floor(x / 4297), x % 4297, 17, 4297)
        return _with(pair, lambda p: (p["a"] * 4297 + p["b"]).cast("int"))

    def written(x: Column) -> Column:
        width = F.when(value.rlike(r"\b[0-9]\b"), "").otherwise("0")
        y, m, d = F.date_format(x, "yyyy"), F.month(x).cast("string"), F.dayofmonth(x).cast("string")
        m, d = (F.when(F.length(n) == 1, F.concat(width, n)).otherwise(n) for n in (m, d))
        return F.when(year_first, F.concat(y, mark, m, mark, d)).when(month_first, F.concat(m, mark, d, mark, y)).otherwise(F.concat(d, mark, m, mark, y))

    def moved(x: Column) -> Column:
        new = _permute_within(permute, x, lambda n: F.dayofmonth(F.date_add(start, n)) > 12)
        return F.when(x.between(0, 73048), _with(F.date_add(start, new), written))

    return _with(F.datediff(F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd"), start), moved)


def _social(key: str, value: Column) -> Column:
    """Areas 001 to 899 but 666, groups from 01 and serials from 0001."""
    area, group, serial = (F.element_at(F.split(value, "-"), i).cast("int") for i in (1, 2, 3))
    place = area - F.when(area > 666, 2).otherwise(1)
    pair = _permute_pair(key, place * 99 + group - 1, serial - 1, 898 * 99, 9999)

    def written(p: Column) -> Column:
        new = F.floor(p["a"] / 99) + 1
        return F.format_string("%03d-%02d-%04d", new + F.when(new >= 666, 1).otherwise(0), p["a"] % 99 + 1, p["b"] + 1)

    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, F.element_at(F.transform(F.array(pair), written), 1))


def _email(key: str, value: Column) -> Column:
    name = F.substring_index(value, "@", 1)
    return F.concat(permute_text(key, name), F.substring(value, F.length(name) + 1, F.length(value)))


_KINDS: tuple[tuple[str, Callable[[str, Column], Column]], ...] = ((EMAIL, _email), (ADDRESS, _address), (DATE, _date), (SOCIAL, _social), (CARD, _card), (PHONE, _phone))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value, or the value itself if it is not valid."""
    choice = F.when(F.lit(False), value)
    for pattern, make in _KINDS:
        choice = choice.when(value.rlike(f"^(?:{pattern})$"), make(key, value))
    return F.coalesce(choice, value)


def pseudonymise(text: Column, key: str) -> Column:
    """A struct of ``text`` with every valid value replaced and ``n_replaced``.

    Whole texts are treated whatever their length.  Null stays null with 0 replaced.
    Numbers that fail their check, such as card-like numbers with a wrong check digit,
    are no personal data and stay.
    """
    found = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))
    new = F.transform(found, lambda x: F.struct(x.alias("old"), pseudonym(x, key).alias("new")))
    state = F.struct(F.split(text, PATTERN, -1).alias("between"), new.alias("values"))

    def join(x: Column) -> Column:
        filled = F.transform(x["values"], lambda value, i: F.concat(value["new"], F.get(x["between"], i + 1)))
        return F.struct(F.concat(F.get(x["between"], F.lit(0)), F.array_join(filled, "")).alias("text"), F.size(F.filter(x["values"], lambda value: value["old"] != value["new"])).alias("n_replaced"))

    replaced = F.element_at(F.transform(F.array(state), join), 1)
    return F.when(text.rlike("[0-9@]"), replaced).otherwise(F.struct(text.alias("text"), F.lit(0).alias("n_replaced")))
