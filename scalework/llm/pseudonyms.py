"""Replace personal data by keyed pseudonyms of the same format.

Validated numbers and dates go through a Feistel network over their own
format: the same key and value give the same pseudonym in every document, and
two values never share one. A holder of the key could undo it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scalework.llm.matches import found, gaps, rewritten

ROUNDS = 6
# The address starts where its run of characters starts, so long runs without "@" are read once.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# 13 to 19 digits in one piece, or in groups of 4-4-4-4 or 4-6-5.
CARD = (r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})(?![0-9])")
_NEXT = r"(?:(?:[ \u00a0\u202f./-]| ?\(|\)[ -]?)?[0-9])"  # a digit, with what may stand between it and the one before
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
# With a country code; as 3-3-4 digits; and with a leading 0, in pairs or after an area code.
PHONE = (rf"(?<![0-9+])(?:(?:\+|00(?=[0-9]{{1,3}}[ (./-]))(?:[17]{_NEXT}{{10}}|33(?: ?\(0\))?{_NEXT}{{9}}|(?!33|[17]){_COUNTRY}{_NEXT}{{6,13}})"
         r"|(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
         r"|0[1-9](?:[ \u00a0\u202f.-][0-9]{2}){4}|\(?0[1-9][0-9]{1,3}(?:\) ?|[ /-])(?:[0-9]{3,4}[ -][0-9]{3,4}|[0-9]{6,8})|0[1-9][0-9]{3}[ -][0-9]{6})(?![0-9])")
_PHONE_HEAD = rf"^(?:(?:\+|00){_COUNTRY}(?: ?\(0\))?|\(?0)"
ADDRESS = r"(?<![0-9])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9])"
# Year first, or last after day and month in either order; a year of two digits only after padded numbers or slashes.
DATE = (r"(?<![0-9])(?<![0-9][./-])(?:(?:19|20)[0-9]{2}(\. |[./-])(?:1[0-2]|0?[1-9])\1(?:3[01]|[12][0-9]|0?[1-9])"
        r"|(?:3[01]|[12][0-9]|0?[1-9])(\. |[./-])(?:3[01]|[12][0-9]|0?[1-9])\2(?:19|20)[0-9]{2}"
        r"|(?:3[01]|[12][0-9]|0[1-9])([.-])(?:3[01]|[12][0-9]|0[1-9])\3[0-9]{2}"
        r"|(?:3[01]|[12][0-9]|0?[1-9])/(?:3[01]|[12][0-9]|0?[1-9])/[0-9]{2})(?![0-9]|[./-][0-9])")
_FIRST_DAY, _DAYS = "1900-01-01", 73049  # to the end of 2099
_SHORT_YEARS = 1930  # years of two digits are those of the hundred years from here
_WALK = 200


def _noise(key: str, label: str, *value: Column) -> Column:
    """A keyed number of up to 48 bits."""
    text = F.concat_ws("|", F.lit(key), F.lit(label), *value)
    return F.conv(F.substring(F.sha2(text, 256), 1, 12), 16, 10).cast("long")


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permute(left: Column, right: Column, left_size: Column | int, right_size: Column | int, key: str, label: str) -> Column:
    """Feistel network over pairs of numbers below the two sizes; returns the struct (left, right).

    Each round adds keyed noise from one half to the other, modulo that
    half's size, so every round, and so the whole, can be undone.
    """
    pair = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    size = lambda s: F.lit(s).cast("long") if isinstance(s, int) else s
    whole = lambda: F.concat_ws("x", size(left_size), size(right_size))

    def step(state: Column, i: Column) -> Column:
        name = F.concat_ws("|", i, whole())
        even = F.struct(F.pmod(state["left"] + _noise(key, label, name, state["right"]), size(left_size)).alias("left"), state["right"].alias("right"))
        odd = F.struct(state["left"].alias("left"), F.pmod(state["right"] + _noise(key, label, name, state["left"]), size(right_size)).alias("right"))
        return F.when(i % 2 == 0, even).otherwise(odd)

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), pair, step)


def permute_digits(digits: Column, key: str, label: str) -> Column:
    """Another string of as many digits (1 to 18): a permutation of all strings of that length."""
    n = F.length(digits)
    a = F.floor(n / 2).cast("int")
    size = lambda k: F.pow(F.lit(10.0), k).cast("long")
    halves = permute(F.coalesce(F.substring(digits, F.lit(1), a).try_cast("long"), F.lit(0)), F.substring(digits, a + 1, n).cast("long"), size(a), size(n - a), key, label)
    return _let(halves, lambda h: F.concat(F.when(a > 0, F.lpad(h["left"].cast("string"), a, "0")).otherwise(""), F.lpad(h["right"].cast("string"), n - a, "0")))


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``; everything else stays."""
    place = lambda i: F.length(digits_of(F.substring(shape, F.lit(1), i + 1)))
    return F.array_join(F.transform(F.split(shape, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number without its check digit."""
    doubled = lambda d, i: F.when(i % 2 == 0, F.when(d > 4, d * 2 - 9).otherwise(d * 2)).otherwise(d)
    return F.aggregate(F.transform(F.transform(F.split(F.reverse(digits), ""), lambda c: c.cast("int")), doubled), F.lit(0), lambda a, b: a + b)


def _is_card(digits: Column) -> Column:
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    return F.pmod(_luhn_sum(body) + F.substring(digits, -1, 1).cast("int"), F.lit(10)) == 0


def card_pseudonym(card: Column, key: str) -> Column:
    """Another card number with a right check digit; what fails the check is no card and stays."""
    def swap(digits: Column) -> Column:
        body, valid = F.substring(digits, F.lit(1), F.length(digits) - 1), _is_card(digits)
        new = _let(permute_digits(body, key, "card"), lambda b: F.concat(b, F.pmod(-_luhn_sum(b), F.lit(10)).cast("string")))
        return F.when(valid, refill(card, new)).otherwise(card)

    return _let(digits_of(card), swap)


def phone_pseudonym(phone: Column, key: str) -> Column:
    """The same country code or leading 0 and the same layout with another number."""
    def swap(digits: Column) -> Column:
        head = F.length(digits_of(F.regexp_extract(phone, _PHONE_HEAD, 0)))
        return refill(phone, F.concat(F.substring(digits, F.lit(1), head), permute_digits(F.substring(digits, head + 1, F.length(digits)), key, "phone")))

    return _let(digits_of(phone), swap)


def address_pseudonym(address: Column, key: str) -> Column:
    """Another IPv4 address."""
    def swap(part: Column) -> Column:
        octet = lambda i: part[i].cast("long")
        mixed = permute(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), 65536, 65536, key, "address")
        return _let(mixed, lambda m: F.concat_ws(".", *[x.cast("string") for h in ("left", "right") for x in (F.shiftright(m[h], 8), m[h] % 256)]))

    return _let(F.split(address, r"\."), swap)


def _other_day(day: Column, key: str) -> Column:
    """Another day number from ``_FIRST_DAY``, by a permutation of all days to the end of 2099.

    A day up to the 12th of a month becomes such a day again, and one in the
    years that can be written with two digits stays in them. So two dates have
    different pseudonyms in every notation, also where day and month could be
    taken for each other. The permutation is repeated until it gets there.
    """
    date = lambda n: F.date_add(F.lit(_FIRST_DAY).cast("date"), n.cast("int"))
    group = lambda d: F.struct((F.dayofmonth(d) <= 12).alias("early"), F.year(d).between(_SHORT_YEARS, _SHORT_YEARS + 99).alias("short"))
    mixed = lambda n: _let(permute(F.floor(n / 271), n % 271, 270, 271, key, "date"), lambda m: m["left"] * 271 + m["right"])
    state = lambda n, done: F.struct(n.cast("long").alias("n"), done.alias("done"))
    step = lambda s, _: F.when(s["done"], s).otherwise(_let(mixed(s["n"]), lambda n: state(n, (n < _DAYS) & (group(date(n)) == group(date(day))))))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_WALK)), state(day, F.lit(False)), step, lambda s: date(s["n"]))


def date_pseudonym(date: Column, key: str) -> Column:
    """Another calendar date from 1900 to 2099 in the same notation; what is no such date stays.

    Where both could be the month, the day is taken to come first, but after slashes.
    """
    def swap(n: Column) -> Column:
        first, second = n[0].cast("int"), n[1].cast("int")
        year_first = F.length(n[0]) == 4
        day_first = (first > 12) | (second <= 12) & ~date.contains("/")
        short = n[2].cast("int")
        year = F.when(year_first, first).when(F.length(n[2]) == 4, short).otherwise(F.pmod(short - _SHORT_YEARS, F.lit(100)) + _SHORT_YEARS)
        month = F.when(year_first | day_first, second).otherwise(first)
        day = F.when(year_first, short).when(day_first, first).otherwise(second)
        number = F.date_diff(F.concat_ws("-", year, month, day).try_cast("date"), F.lit(_FIRST_DAY).cast("date"))

        def written(new: Column) -> Column:
            y, m, d = F.year(new), F.month(new), F.dayofmonth(new)
            values = F.when(year_first, F.array(y, m, d)).when(day_first, F.array(d, m, y)).otherwise(F.array(m, d, y))
            # Numbers of one digit have no leading 0, and may become two digits.
            parts = F.zip_with(n, values, lambda old, v: F.when(F.length(old) == 1, v.cast("string")).otherwise(
                F.lpad((v % F.pow(F.lit(10), F.length(old)).cast("int")).cast("string"), F.length(old), "0")))
            between = F.regexp_extract(date, "[^0-9]+", 0)
            return _let(parts, lambda p: F.concat(p[0], between, p[1], between, p[2]))

        return _let(number, lambda k: F.when(k.isNotNull(), _let(_other_day(k, key), written)))

    return F.coalesce(_let(F.regexp_extract_all(date, F.lit("[0-9]+"), F.lit(0)), swap), date)


def email_pseudonym(email: Column, key: str) -> Column:
    """The same domain and layout; letters and digits of the local part come from a keyed digest.

    This is linked like the others but is not a permutation: two long local
    parts share a pseudonym only if their digests agree.
    """
    local = F.substring_index(email, "@", 1)
    digest = F.concat(*[F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lit(i), F.lower(email)), 256) for i in (1, 2)])
    number = lambda i: F.conv(F.substring(digest, F.pmod(i * 2, F.lit(126)) + 1, F.lit(2)), 16, 10).cast("int")
    letter = lambda i: F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), number(i) % 26 + 1, F.lit(1))
    swap = lambda c, i: F.when(c.rlike("[0-9]"), (number(i) % 10).cast("string")).when(c.rlike("[A-Za-z]"), letter(i)).otherwise(c)
    return F.concat(F.array_join(F.transform(F.split(local, ""), swap), ""), F.substring(email, F.length(local) + 1, F.length(email)))


def _phone_or_none(match: Column, key: str) -> Column:
    """A phone number's pseudonym; a card number, and what only looks like one, stays as it is."""
    phone = match.rlike(f"^(?:{PHONE})$") & ~(match.rlike(f"^{CARD}$") & _is_card(digits_of(match)))
    return F.when(phone, phone_pseudonym(match, key)).otherwise(match)


# The search for phone numbers steps over card numbers, or it would find some inside them.
KINDS = (("email", EMAIL, email_pseudonym), ("address", ADDRESS, address_pseudonym), ("card", CARD, card_pseudonym),
         ("phone", f"{CARD}|{PHONE}", _phone_or_none), ("date", DATE, date_pseudonym))


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text", counts: bool = False) -> DataFrame:
    """The documents with e-mail addresses, IPv4 addresses, card and phone numbers and dates replaced.

    Phone numbers are found with a country code, as 3-3-4 digits, or with a
    leading 0 and an area code; dates in numbers, in any order but a year of
    two digits in front. All rows and columns are kept and each text keeps its
    length, but for IPv4 addresses and for days and months without a leading
    0, which may get more or fewer digits. Equal values get equal
    pseudonyms under one key. Null and empty texts stay as they are. With
    ``counts``, a column ``n_<kind>`` for each kind tells how many matches of
    its pattern the text had; ``n_phone`` includes those that look like card numbers.
    """
    names, out = docs.columns, docs
    for kind, pattern, replace in KINDS:
        # Each text is cut at the matches in one step and joined in the next, so that neither is done twice.
        cut = out.withColumns({"_found": found(out[text_column], pattern), "_gaps": gaps(out[text_column], pattern)})
        size = F.coalesce(F.size("_found"), F.lit(0))
        new = F.when(size > 0, rewritten(F.col("_gaps"), F.col("_found"), lambda m, f=replace: f(m, key))).otherwise(F.col(text_column))
        out = cut.withColumns({text_column: new} | ({f"n_{kind}": F.greatest(size, F.lit(0))} if counts else {})).drop("_found", "_gaps")
    return out.select(*[F.col(f"`{c}`") for c in names], *[f"n_{k}" for k, *_ in KINDS if counts])
