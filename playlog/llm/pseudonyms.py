"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Payment card numbers with a right check digit, international phone numbers, United
States social security numbers, IPv4 addresses, and calendar dates are replaced by others of the same kind and
format. A keyed Feistel network permutes the values: its two halves take turns
in being shifted by a keyed hash of the other, modulo the half's size, so that
different values stay different and equal values stay equal wherever they occur.
E-mail addresses have no numeric range to permute and become a keyed hash at a
reserved domain. Everything is a SQL expression; only texts with a match do more
than one pattern search.

Defined cases: null stays null; the work grows with a text's length, whatever it holds; a number that fails its check (card digits,
address bytes over 255, impossible dates) is not personal data and stays. Dates
are those written in digits with a four-digit year, with or without leading zeros
and a time behind a T; they are permuted from 1900 to 2099, and others stay. A number's separators and a phone
number's first digit stay. Card numbers are looked for among the numbers beside
them, in the layouts that cards have; one in any other layout is found if it
stands alone. Outside North America phone numbers vary in length, so a short
number right behind one counts as part of it as long as both have 15 digits at most.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
#: Repeats are possessive or bounded in all patterns, so that no text makes them recurse or start over without end.
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: Social security numbers of the United States.
SECURITY = r"(?<![\w.-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
IPV4 = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
DATE = (
    r"(?<![\w./-])(?:\d{4}(?:-\d{1,2}-|/\d{1,2}/)\d{1,2}|\d{1,2}(?:-\d{1,2}-|/\d{1,2}/|\.\d{1,2}\.)\d{4})"
    r"(?!(?![Tt]\d)\w|[./-]\d)"
)
#: Layouts of card numbers, the most common first.
CARD_LAYOUTS = (
    r"\d{13,19}",
    r"\d{4}(?:[ -]\d{4}){3}",
    r"\d{4}[ -]\d{6}[ -]\d{4,5}",
    r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}",
    r"\d{6}[ -]\d{13}",
    r"\d{4}[ -]\d{5}[ -]\d{6}",
    r"\d{4}[ -]\d{4}[ -]\d{5}",
    r"\d{4}(?:[ -]\d{3}){3}",
)
#: The same layouts as the sizes of their groups of digits.
CARD_GROUPS = (
    "13", "14", "15", "16", "17", "18", "19", "4-4-4-4", "4-6-4", "4-6-5", "4-4-4-4-3", "6-13", "4-5-6", "4-4-5", "4-3-3-3"
)
#: North American numbers have a fixed length, so a number that follows one is not taken for part of it.
#: Others have 8 to 15 digits and end before a date, an address, a fraction or a card number.
PHONE = (
    r"(?<!\w)\+(?:1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}"
    rf"|[2-9](?:(?:[ .-](?!\d+/|{DATE}|{IPV4}|{CARD_LAYOUTS[1]}(?!\w)|{CARD_LAYOUTS[2]}(?!\w)))?\(?\d\)?){{7,14}})(?!\w)"
)
#: Numbers in a row that have the digits for a card number; dates and addresses are not among them.
NUMBERS = rf"(?<![\w+])(?=\d(?:[ -]?\d){{12}})\d++(?!\w)(?:[ -](?!{DATE}|{IPV4}|{SECURITY})\d++(?!\w))*+"
PERSONAL = "|".join((EMAIL, DATE, IPV4, SECURITY, PHONE, NUMBERS))
#: Numbers in a row that are marked together; any size gives the same marks.
STRETCH = 1_000
#: Days from 1900-01-01 to 2099-12-31, as the product of the halves' sizes.
DAYS = (17, 4297)
DATE_FORMATS = ("y-M-d", "y/M/d", "d.M.y", "d/M/y", "M/d/y", "d-M-y", "M-d-y")


def permute(value: Column, sizes: tuple, key: str, kind: str) -> Column:
    """A keyed permutation of the whole numbers below the product of two ``sizes``."""
    first, second = (F.lit(s).cast("long") if isinstance(s, int) else s for s in sizes)
    start = F.struct(F.floor(value / second).cast("long").alias("a"), F.pmod(value, second).cast("long").alias("b"))

    def turn(halves: Column, i: Column) -> Column:
        seed = F.concat_ws("|", F.lit(key), F.lit(kind), first, second, i, halves["b"])
        shift = F.conv(F.substring(F.sha2(seed, 256), 1, 14), 16, 10).cast("long")
        size = F.when(i % 2 == 0, first).otherwise(second)
        return F.struct(halves["b"].alias("a"), F.pmod(halves["a"] + shift, size).alias("b"))

    rounds = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(rounds, start, lambda h, i: turn(h, i - 1), lambda h: h["a"] * second + h["b"])


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the digit strings (up to 18 digits) of one length."""
    half = F.floor(F.length(digits) / 2)
    power = lambda n: F.rpad(F.lit("1"), (n + 1).cast("int"), F.lit("0")).cast("long")
    number = permute(digits.cast("long"), (power(F.length(digits) - half), power(half)), key, kind)
    return F.lpad(number.cast("string"), F.length(digits), F.lit("0"))


def luhn_sum(digits: Column) -> Column:
    """The check sum of a card number; valid if divisible by 10."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.try_cast("int").alias("d"), i.alias("i")))

    def add(total: Column, p: Column) -> Column:
        doubled = 2 * p["d"] - F.when(p["d"] > 4, 9).otherwise(0)
        return total + F.coalesce(F.when(p["i"] % 2 == 0, p["d"]).otherwise(doubled), F.lit(0))

    return F.aggregate(places, F.lit(0), add)


def fill_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, in order."""
    def put(i: Column) -> Column:
        char = F.substr(value, i, F.lit(1))
        nth = F.length(F.regexp_replace(F.substr(value, F.lit(1), i), "[^0-9]", ""))
        return F.when(char.between("0", "9"), F.substr(digits, nth, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), put), "")


def bind(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def is_card(digits: Column) -> Column:
    return F.length(digits).between(13, 19) & (luhn_sum(digits) % 10 == 0)


def replace_cards(numbers: Column, key: str) -> Column:
    """A match of ``NUMBERS`` with every card number in it replaced.

    The numbers are gone through by place, and at each one the groups of digits
    from there on are compared with the layouts, so the work grows with their
    count. Of card numbers that overlap the first is replaced.
    """
    digits_of = lambda text: F.regexp_replace(text, "[^0-9]", "")

    def new_card(card: Column) -> Column:
        digits = digits_of(card)
        body = permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
        return fill_format(card, F.concat(body, F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")))

    def groups_at(digits: Column, place: Column) -> Column:
        """How many numbers from a place on make up a card number; 0 if none do."""
        def fits(count: Column) -> Column:
            some = F.slice(digits, place + 1, count)
            layout = F.array_join(F.transform(some, lambda d: F.length(d).cast("string")), "-")
            return layout.isin(*CARD_GROUPS) & is_card(F.array_join(some, ""))

        return F.coalesce(F.get(F.filter(F.array(*map(F.lit, (1, 4, 3, 5, 2))), fits), F.lit(0)), F.lit(0))

    def marks(counts: Column) -> Column:
        """Per number: how many make up the card number that starts there, 0 for none, or ``-`` inside one."""
        def mark(state: Column, count: Column) -> Column:
            inside = state["left"] > 0
            new = F.when(inside, "-").otherwise(count.cast("string"))
            left = F.when(inside, state["left"] - 1).otherwise(F.greatest(count - 1, F.lit(0)))
            return F.struct(left.alias("left"), F.concat(state["marks"], new).alias("marks"))

        def mark_stretch(state: Column, stretch: Column) -> Column:
            start = F.struct(state["left"].alias("left"), F.lit("").alias("marks"))
            done = F.aggregate(F.slice(counts, stretch * STRETCH + 1, STRETCH), start, mark)
            return bind(done, lambda d: F.struct(d["left"].alias("left"), F.array_append(state["marks"], d["marks"]).alias("marks")))

        stretches = F.sequence(F.lit(0), F.floor((F.size(counts) - 1) / STRETCH).cast("int"))
        start = F.struct(F.lit(0).alias("left"), F.array().cast("array<string>").alias("marks"))
        return F.split(F.aggregate(stretches, start, mark_stretch, lambda s: F.array_join(s["marks"], "")), "")

    def replace(parts: Column, marks: Column) -> Column:
        def text(part: Column, place: Column) -> Column:
            mark = F.get(marks, place)
            card = F.array_join(F.slice(parts, place + 1, F.try_to_number(mark, F.lit("9")).cast("int")), "")
            return F.when(mark == "0", part).when(mark == "-", "").otherwise(new_card(card))

        return F.array_join(F.transform(parts, text), "")

    def in_parts(parts: Column) -> Column:
        found = bind(F.transform(parts, digits_of), lambda d: F.transform(d, lambda _, place: groups_at(d, place)))
        return bind(found, lambda f: F.when(F.exists(f, lambda n: n > 0), bind(marks(f), lambda m: replace(parts, m))))

    alone = F.when(is_card(digits_of(numbers)), new_card(numbers))
    return F.coalesce(bind(F.split(numbers, "(?<=[ -])"), in_parts), alone, numbers)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``; the value itself if it fails its check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    phone = F.concat(F.substr(digits, F.lit(1), F.lit(1)), permute_digits(F.substr(digits, F.lit(2)), key, "phone"))
    octets = F.transform(F.split(value, r"\."), lambda o: o.try_cast("int"))
    address = F.aggregate(octets, F.lit(0).cast("long"), lambda n, o: n * 256 + o)
    moved = permute(address, (65_536, 65_536), key, "address")
    new_address = F.concat_ws(".", *[F.pmod(F.floor(moved / 256**n), F.lit(256)).cast("string") for n in (3, 2, 1, 0)])
    mail = F.concat(F.lit("u"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256), 1, 16), F.lit("@mail.invalid"))
    dates, short = [], value.rlike(r"\b\d\b")
    for form in DATE_FORMATS:
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit("1900-01-01").cast("date"))
        new_day = F.date_add(F.lit("1900-01-01").cast("date"), permute(day, DAYS, key, "date").cast("int"))
        padded = form.replace("M", "MM").replace("d", "dd")
        written = F.when(short, F.date_format(new_day, form)).otherwise(F.date_format(new_day, padded))
        dates.append(F.when(day.between(0, DAYS[0] * DAYS[1] - 1), written))
    size = F.length(digits)
    return F.coalesce(
        F.when(value.contains("@"), mail),
        F.when(value.rlike(f"^(?:{DATE})$"), F.coalesce(*dates, value)),
        F.when(value.rlike(f"^(?:{IPV4})$"), F.when(F.forall(octets, lambda o: o <= 255), new_address).otherwise(value)),
        F.when(value.rlike(f"^(?:{SECURITY})$"), fill_format(value, permute_digits(digits, key, "security"))),
        F.when(value.startswith("+"), F.when(size.between(8, 15), fill_format(value, phone)).otherwise(value)),
        replace_cards(value, key),
    )


def pseudonymise(text: Column, key: str) -> Column:
    """A text with all personal numbers, dates and addresses replaced."""
    found = F.transform(F.regexp_extract_all(text, F.lit(PERSONAL), 0), lambda v: pseudonym(v, key))
    pieces = F.zip_with(F.split(text, PERSONAL, -1), found, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    return F.when(text.rlike(PERSONAL), F.array_join(pieces, "")).otherwise(text)
