"""Replace personal data by keyed pseudonyms of the same format.

Card numbers (valid check digit), telephone numbers, IPv4 addresses, calendar
dates and the names in e-mail addresses are each written as a sequence of
digits with radixes and permuted by a Feistel network. The mapping is one to
one for a key, so equal values stay equal in every document, and a pseudonym
is as valid as the value it stands for.

Telephone numbers are found in these forms: ``(415) 555-0132``,
``415-555-0132`` (also with dots or spaces), both also after ``+1`` or ``1``,
and ``+`` with a country code and 6 to 12 more digits, such as
``+49 30 1234567``. Other national forms and digits without separators are
not taken for telephone numbers. Dates are found as ``2024-03-14``,
``2024/03/14``, ``14.03.2024``, ``03/14/2024`` and ``14/03/2024``, the last two
also without leading zeros; where both readings are possible, the month comes
first. Years have four digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import own_columns

ROUNDS = 8
#: Dates move within periods of 270 x 271 days, the first of which starts here.
EPOCH, DAYS = "1900-01-01", (270, 271)
#: How often a day is moved on at most; two in five days need another move.
DAY_MOVES = 60

#: A host name has at most 126 labels before the last; without that limit a long text of them would exhaust the stack.
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]{1,63}+\.){1,126}[A-Za-z]{2,}"
BRACKETED = r"(?:(?<![\w+])\+?1[ .-]?)?(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)"
SEPARATED = r"(?<![\w.+-])(?:\+?1[ .-]?)?[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4}(?!\w|[.-]\d)"
#: Country codes in use, those of three digits by their first two; numbers of country 1 have the forms above.
COUNTRY = r"(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|(?:2[1-69]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])\d)"
ABROAD = rf"(?<![\w+])\+{COUNTRY}(?: ?\(0\))?(?:[ .()/-]{{0,2}}\d){{6,12}}(?!\w|[.-]\d)"
PHONE = "|".join([BRACKETED, r"(?<![\w+])\+1[2-9]\d\d[2-9]\d{6}(?!\w)", SEPARATED, ABROAD])
ADDRESS = rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)"
DATE = r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4})(?!\w|[.-]\d)|(?<![\w./-])(?:\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4})(?!\w|[./-]\d|/)"
CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\w|[.-]\d)"
ANY = "|".join([EMAIL, PHONE, ADDRESS, DATE, CARD])


def permute(digits: Column, radixes: Column, key: str) -> Column:
    """``digits`` (ints, each below its radix) permuted one to one among all sequences with these radixes."""
    half = F.floor(F.size(digits) / 2).cast("int")
    first = lambda x: F.slice(x, 1, half)
    rest = lambda x: F.slice(x, half + 1, F.size(digits) - half)

    def step(state: Column, number: Column) -> Column:
        # Each digit of one half moves by an amount that the key, the round and the other half decide.
        mixed = F.sha2(F.concat_ws("|", F.lit(key), number, F.array_join(state["b"].cast("array<string>"), ",")), 256)
        moved = F.transform(
            F.array(mixed),
            lambda h: F.transform(state["a"], lambda x, i: F.pmod(x + F.conv(F.substr(h, 1 + 4 * (i % 16), F.lit(4)), 16, 10).cast("int"), F.get(state["ra"], i))),
        )[0]
        return F.struct(state["b"].alias("a"), state["rb"].alias("ra"), moved.alias("b"), state["ra"].alias("rb"))

    begin = F.struct(first(digits).alias("a"), first(radixes).alias("ra"), rest(digits).alias("b"), rest(radixes).alias("rb"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), begin, step, lambda s: F.concat(s["a"], s["b"]))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def permute_text(text: Column, key: str, leading: tuple[int, ...] = ()) -> Column:
    """Letters and digits of ``text`` permuted; case, other characters and their places stay.

    At the places ``leading`` a digit from 2 to 9 becomes another of these, and 0 or 1 one of those.
    """
    plain = F.regexp_replace(F.lower(text), "[^a-z0-9]", "")
    high = lambda i: i.isin(*leading) & (F.substr(plain, i + 1, F.lit(1)) > "1") if leading else F.lit(False)
    low = lambda i: F.when(high(i), 2).otherwise(0)
    wide = lambda i: F.when(high(i), 8).when(i.isin(*leading), 2).otherwise(10) if leading else F.lit(10)
    digits = F.transform(F.split(plain, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.ascii(c) - 48 - low(i)).otherwise(F.ascii(c) - 97))
    radixes = F.transform(F.split(plain, ""), lambda c, i: F.when(c.rlike("[0-9]"), wide(i)).otherwise(F.lit(26)))

    def place(new: Column) -> Column:
        def put(c: Column, i: Column) -> Column:
            at = F.length(F.regexp_replace(F.substr(text, F.lit(1), i), "[^A-Za-z0-9]", ""))
            first = F.when(c.rlike("[0-9]"), 48 + low(at)).when(c.rlike("[a-z]"), 97).otherwise(65)
            return F.when(c.rlike("[A-Za-z0-9]"), F.char(first + F.get(new, at))).otherwise(c)

        return F.array_join(F.transform(F.split(text, ""), put), "")

    return F.when(plain == "", text).otherwise(_let(permute(digits, radixes, key), place))


def _phone(found: Column, key: str) -> Column:
    """The country code stays; a number of country 1 gets the same pseudonym with and without it."""
    abroad = found.rlike(rf"^\+{COUNTRY}")
    code = F.when(abroad, F.regexp_extract(found, rf"^\+{COUNTRY}(?: ?\(0\))?", 0)).otherwise(F.regexp_extract(found, r"^(?:\+?1[ .-]?)?", 0))
    number = F.substr(found, F.length(code) + 1)
    return F.concat(code, F.when(abroad, permute_text(number, key)).otherwise(permute_text(number, key, (0, 3))))


def _card(found: Column, key: str) -> Column:
    valid = F.call_function("luhn_check", F.regexp_replace(found, r"\D", ""))
    body = permute_text(F.regexp_extract(found, r"^(.*)\d$", 1), key)
    checked = lambda new: F.concat(new, F.filter(F.array(*map(F.lit, "0123456789")), lambda d: F.call_function("luhn_check", F.concat(F.regexp_replace(new, r"\D", ""), d)))[0])
    return F.when(valid, _let(body, checked)).otherwise(found)


def _address(found: Column, key: str) -> Column:
    new = permute(F.split(found, r"\.").cast("array<int>"), F.array_repeat(F.lit(256), 4), key)
    return F.array_join(new.cast("array<string>"), ".")


def _date(found: Column, key: str) -> Column:
    def moved(day: Column) -> Column:
        within = F.pmod(day, F.lit(DAYS[0] * DAYS[1]))
        new = permute(F.array(F.floor(within / DAYS[1]).cast("int"), within % DAYS[1]), F.array(*map(F.lit, DAYS)), key)
        return _let(new, lambda x: (day - within + x[0] * DAYS[1] + x[1]).cast("int"))

    def move(form: str, again=None) -> Column:
        written = lambda day: F.date_format(F.date_add(F.lit(EPOCH).cast("date"), day), form)
        day = moved(F.datediff(F.try_to_timestamp(found, F.lit(form)), F.lit(EPOCH)))
        return _let(day if again is None else again(day), written)

    def late(day: Column) -> Column:
        # A day up to the 12th would read as a month, so such days are moved on until another comes.
        early = lambda x: F.dayofmonth(F.date_add(F.lit(EPOCH).cast("date"), x)) <= 12
        return F.aggregate(F.sequence(F.lit(1), F.lit(DAY_MOVES)), day, lambda x, _: F.when(early(x), moved(x)).otherwise(x))

    padded = found.rlike(r"^\d\d/\d\d/")
    return F.coalesce(
        F.when(F.substr(found, F.lit(3), F.lit(1)) == ".", move("dd.MM.yyyy"))
        .when(found.contains("-"), move("yyyy-MM-dd"))
        .when(found.rlike("^\\d{4}/"), move("yyyy/MM/dd"))
        .when(padded, F.coalesce(move("MM/dd/yyyy"), move("dd/MM/yyyy", late)))
        .otherwise(F.coalesce(move("M/d/yyyy"), move("d/M/yyyy", late))),
        found,
    )


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one value that ``ANY`` matches; an invalid number or date stays as it is."""
    return (
        F.when(found.contains("@"), F.concat(permute_text(F.substring_index(found, "@", 1), key), F.lit("@"), F.substring_index(found, "@", -1)))
        .when(found.rlike(rf"^(?:{PHONE})$"), _phone(found, key))
        .when(found.rlike(rf"^{ADDRESS}$"), _address(found, key))
        .when(found.rlike(rf"^(?:{DATE})$"), _date(found, key))
        .otherwise(_card(found, key))
    )


@own_columns("_found", "_new")
def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``n_replaced``, the number of values replaced.

    Equal values get equal pseudonyms under one ``key``; whoever has the key
    can tell what they stand for, so it must be secret. Null text stays null with 0 replaced. Other columns pass through; an input
    column ``n_replaced`` is replaced.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    join = lambda new: F.array_join(F.transform(F.split("text", ANY, -1), lambda part, i: F.concat(part, F.coalesce(F.get(new, i), F.lit("")))), "")
    differ = F.size(F.filter(F.arrays_zip("_found", "_new"), lambda x: x["_found"] != x["_new"]))
    return (
        docs.drop("n_replaced")
        .withColumn("_found", F.when(F.col("text").rlike(ANY), found))
        .withColumn("_new", F.transform("_found", lambda x: pseudonym(x, key)))
        .withColumn("text", F.when(F.col("_found").isNull(), F.col("text")).otherwise(join(F.col("_new"))))
        .withColumn("n_replaced", F.when(F.col("_found").isNull(), 0).otherwise(differ).cast("bigint"))
        .drop("_found", "_new")
    )
