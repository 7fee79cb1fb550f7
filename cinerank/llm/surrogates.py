"""Replacing personal data by keyed surrogates.

Each e-mail address, phone, card or account number, network address, secret and
titled name gets a stand-in of its own kind and format, derived from a secret
key.  The same person or number gets the same stand-in everywhere, different
ones stay different, and no stand-in is a value that the texts really hold.
Names found with a title are replaced wherever else the same text has them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.session import materialise

MALE = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Г-н"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Г-жа"]
#: Titles that tell no gender.
OTHER = ["Dr", "Prof", "Professor", "Doctor", "Docteur", "Doktor", "Доктор", "Профессор", "Κύριος", "Κυρία"]
TITLE = f"(?:{'|'.join(MALE + FEMALE + OTHER)})\\.?"
#: A capitalised word of two letters or more, without a possessive ending.
NAME = (r"\p{Lu}(?:\p{L}++|(?=['’\-]\p{L}{2}))"
        r"(?:['’\-](?![sS](?!\p{L}))\p{L}++){0,9}+")

#: Ways to write phone numbers.  Those without a country code, brackets or a
#: leading zero are told from plain figures by their grouping; groups that could as
#: well be thousands (912 345 678), years, dates or longer lists stay.
PHONES = [
    r"(?:\+\d{1,3}[ .\-]?)?(?:\(\d{2,4}\)[ .\-]?|(?!(?:(?:19|20)\d\d[ .\-]){2})\d{2,4}[ .\-])"
    r"\d{3,4}[ .\-]\d{4}",
    r"\+[17](?:[ .\-/()]{0,2}\d){10}",
    r"\+[1-9](?:[ .\-/()]{0,2}\d){7,14}+",
    r"(?=\(\d(?:[ .\-/)]{0,2}\d){7})\((?!(?:19|20)\d\d\))"
    r"\d{2,5}\)[ .\-/]?\d{2,8}(?:[ .\-]\d{2,5}){0,3}",
    r"0\d(?:[ .\-]\d\d){4}",
    r"(?!\d\d[./\-]\d\d[./\-]\d{4}|(?<=\d[ .])\d{3}(?:[ .]\d{3}){2}(?!\d))"
    r"(?=\d(?:[ ./\-]?\d){8})0\d{1,4}[ ./\-]\d{2,8}(?:[ .\-]\d{2,5}){0,4}",
    r"(?<!\d[ ,.\-])(?:[1-9]\d{1,2}(?:[ \-]\d{3}(?:[ \-]\d\d){2}|(?:[ \-]\d\d){3})|[1-9]\d\d-\d{3}-\d{3}"
    r"|[1-9]\d\d[ \-]\d{7}|[6-9]\d{4} \d{5})(?![ ,.\-]\d)",
]
#: Country codes have one to three digits, which their first ones tell.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: Kinds of personal data, in the order in which they are tried at one place.
KINDS = {
    "email": r"(?<![\w.%+\-])[\w.%+\-]{1,64}+@(?:[A-Za-z0-9\-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "secret": r"\b(?i:password|passwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
              r"[A-Za-z0-9+/_\-]{8,}+",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "card": r"(?<![\w.+\-])\d(?:[ \-]?\d){12,18}+(?!\w)",
    "phone": rf"(?<![\w+])(?:{'|'.join(PHONES)})(?!-?\w|:\d)",
    "social": r"(?<![\w\-])\d{3}-\d{2}-\d{4}(?![\w\-])",
    "person": rf"\b{TITLE} {NAME}(?: {NAME}){{0,2}}",
}
ANY = "|".join(f"(?:{pattern})" for pattern in KINDS.values())
#: Syllables of invented names, by script.
LATIN = ["ba", "ce", "di", "fo", "gu", "la", "me", "ni", "ro", "su", "ta", "ve", "wi", "zo", "ka", "le"]
GREEK = ["βα", "δε", "φι", "γο", "λα", "με", "νι", "ρο", "σα", "τε", "κι", "πο", "θα", "ζε", "χι", "ξο"]
CYRILLIC = ["ба", "ве", "ди", "фо", "гу", "ла", "ме", "ни", "ро", "су", "та", "зе", "ки", "по", "ка", "ле"]


#: Kinds of names, in the order in which a bare word is taken for one.
NAMES = ("surname", "male", "female", "given")


def match_kind(found: Column) -> Column:
    return F.coalesce(*[F.when(found.rlike(f"^(?:{pattern})$"), F.lit(kind))
                        for kind, pattern in KINDS.items()])


def units(found: Column) -> Column:
    """The parts of a match that get stand-ins: ``kind`` and ``value`` each.

    A name gives one part per word, given names with the gender that the title
    tells; a secret gives only its value.
    """
    words = F.slice(F.split(found, " "), 2, 9)
    given = (F.when(found.rlike(f"^(?:{'|'.join(FEMALE)})\\b"), "female")
             .when(found.rlike(f"^(?:{'|'.join(MALE)})\\b"), "male").otherwise("given"))
    kind = match_kind(found)
    one = lambda kind, value: F.struct(kind.alias("kind"), value.alias("value"))
    names = F.transform(words, lambda word, i: one(
        F.when(i == F.size(words) - 1, "surname").otherwise(given), word))
    value = F.when(kind == "secret", F.regexp_extract(found, r"[A-Za-z0-9+/_\-]+$", 0))
    # A long number is a card only if its check digit is right.
    plain = ~kind.eqNullSafe("card") | F.call_function("luhn_check", F.regexp_replace(found, "[^0-9]", ""))
    return F.when(kind == "person", names).otherwise(
        F.filter(F.array(one(kind, value.otherwise(found))), lambda _: plain))


def canonical(kind: Column, value: Column) -> Column:
    """One form for all spellings of the same thing."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.when(kind.isin("phone", "card", "social"), digits).when(
        kind == "secret", value).when(kind == "iban", F.regexp_replace(value, " ", "")).otherwise(
        F.lower(value))


def number(code: Column, i: Column) -> Column:
    """The ``i``-th byte of a hexadecimal digest, from the start again at its end."""
    return F.conv(F.substr(code, (i * 2) % 64 + 1, F.lit(2)), 16, 10).cast("int")


def redraws(code: Column) -> Column:
    """How often a stand-in was drawn again: the number after the digest."""
    return F.substr(code, F.lit(65)).cast("int")


def reshaped(value: Column, code: Column, letters: str) -> Column:
    """``value`` with every digit and letter replaced by another of its class.

    Signs do not count as places, so other spellings get the same characters."""
    def place(c: Column, i: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substr(value, F.lit(1), i), "[^A-Za-z0-9]", ""))
        letter = F.substr(F.lit(letters), number(code, nth) % len(letters) + 1, F.lit(1))
        return (F.when(c.rlike("[0-9]"), (number(code, nth) % 10).cast("string"))
                .when(c.rlike("[a-z]"), letter).when(c.rlike("[A-Z]"), F.upper(letter)).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), place), "")


def invented_name(kind: Column, value: Column, code: Column) -> Column:
    """Four syllables and one more for each redraw, so that names never run out,
    in the script of ``value``, with an ending for the gender of given names,
    capitalised or in capitals as ``value`` is."""
    russian, greek = value.rlike(r"\p{IsCyrillic}"), value.rlike(r"\p{IsGreek}")
    scripted = lambda latin, other, third: F.when(russian, other).when(greek, third).otherwise(latin)
    pick = lambda syllables: F.array_join(F.transform(
        F.sequence(F.lit(0), redraws(code) + 3),
        lambda i: F.element_at(F.array(*map(F.lit, syllables)), number(code, i) % 16 + 1)), "")
    ending = F.when(kind == "female", scripted("na", "на", "να")).when(
        kind == "male", scripted("n", "н", "ν")).otherwise("")
    name = F.initcap(F.concat(scripted(pick(LATIN), pick(CYRILLIC), pick(GREEK)), ending))
    return F.when((F.length(value) > 1) & (value == F.upper(value)), F.upper(name)).otherwise(name)


def stand_in(kind: Column, value: Column, code: Column) -> Column:
    """The replacement of ``value``: phones keep their country code, cards
    their first digit and a valid check digit, addresses their last domain label.
    Mail addresses and secrets grow by a letter with each redraw."""
    abc = "abcdefghijklmnopqrstuvwxyz"
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (
        number(code, i * 2) * 256 + number(code, i * 2 + 1)) % 254 + 1), ".")
    country = F.regexp_extract(value, COUNTRY, 0)
    shaped = reshaped(value, code, abc)
    phone = F.concat(country, F.substr(shaped, F.length(country) + 1))
    card = F.concat(F.substr(value, F.lit(1), F.lit(1)),
                    F.substr(shaped, F.lit(2), F.length(value) - 2))
    valid = lambda digits: F.call_function("luhn_check", digits)
    plain = F.regexp_replace(card, "[^0-9]", "")
    checked = F.filter(F.array(*map(F.lit, "0123456789")),
                       lambda d: valid(F.concat(plain, d)))[0]
    card = F.concat(card, F.when(valid(F.regexp_replace(value, "[^0-9]", "")), checked)
                    .otherwise(F.substr(shaped, F.length(value))))
    top = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    more = F.translate(F.substr(code, F.lit(1), redraws(code)), "0123456789", "abcdefabcd")
    email = F.concat(more, F.substr(shaped, F.lit(1), F.length(value) - F.length(top)), top)
    secret = F.concat(more, F.when(value.rlike("^[0-9a-f]+$"), reshaped(value, code, "abcdef"))
                      .otherwise(shaped))
    return (F.when(kind == "address", octets).when(kind == "phone", phone)
            .when(kind == "card", card).when(kind == "email", email).when(kind == "secret", secret)
            .when(kind.isin(*NAMES), invented_name(kind, value, code))
            .otherwise(shaped))


def choose_codes(values: DataFrame, key: str, attempts: int = 50) -> DataFrame:
    """A digest and the number of redraws, as one ``code``, for each distinct
    ``kind``, ``form`` (with a sample ``value``).

    Stand-ins that coincide with each other or with a real value are drawn
    again, all but the first of each group, until none is left.  Names, mail
    addresses and secrets get longer each time; only numbers, whose format is
    fixed, can fail to come apart within ``attempts``.
    """
    kind, form, value = F.col("kind"), F.col("form"), F.col("value")
    drawn = values.withColumn("attempt", F.lit(0))
    for _ in range(attempts):
        code = F.concat(F.sha2(F.concat_ws("\x00", F.lit(key), kind, form, F.col("attempt")), 256),
                        F.col("attempt"))
        drawn = materialise(drawn.withColumn("code", code).withColumn(
            "made", canonical(kind, stand_in(kind, value, F.col("code")))), "surrogates")
        first = drawn.groupBy("kind", "made").agg(F.min("form").alias("_first"))
        real = values.select("kind", F.col("form").alias("made"), F.lit(True).alias("_real"))
        checked = drawn.join(first, ["kind", "made"]).join(real, ["kind", "made"], "left")
        again = (form != F.col("_first")) | F.col("_real").isNotNull()
        if checked.filter(again).isEmpty():
            return drawn.select("kind", "form", "code")
        drawn = checked.select("kind", "form", "value",
                               (F.col("attempt") + again.cast("int")).alias("attempt"))
    raise ValueError(f"no distinct stand-ins after {attempts} draws")


def without_names(text: Column, codes: Column) -> Column:
    """``text`` with the names among the keys of ``codes`` replaced, whether or
    not a title stands before them.  A word that is both surname and given name
    counts as the surname."""
    keys = F.filter(F.map_keys(codes), lambda k: F.substring_index(k, "\x00", 1).isin(*NAMES))
    forms = F.array_distinct(F.transform(keys, lambda k: F.substring_index(k, "\x00", -1)))
    longest = F.reverse(F.array_sort(F.transform(
        forms, lambda form: F.struct(F.length(form).alias("length"), form.alias("form")))))
    # Names hold only letters, hyphens and apostrophes, which mean themselves in a pattern.
    pattern = F.concat(F.lit(r"(?<!\p{L})(?=\p{Lu})(?iu:"),
                       F.array_join(F.transform(longest, lambda pair: pair["form"]), "|"),
                       F.lit(r")(?!\p{L})"))

    def swap(word: Column) -> Column:
        found = [(kind, codes[F.concat(F.lit(f"{kind}\x00"), F.lower(word))]) for kind in NAMES]
        return F.coalesce(*[F.when(code.isNotNull(), invented_name(F.lit(kind), word, code))
                            for kind, code in found], word)

    swapped = F.array_join(F.flatten(F.zip_with(
        F.split(text, pattern, -1), F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), swap),
        lambda gap, made: F.array(gap, F.coalesce(made, F.lit(""))))), "")
    return F.when(F.size(keys) > 0, swapped).otherwise(text)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, all columns and rows kept.

    Texts without personal data, empty and null ones included, stay as they
    are.  ``key`` decides the stand-ins: the same key gives the same ones, as
    long as no collision forces another draw.
    """
    has = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    hits = materialise(
        docs.filter(has).select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"),
                                F.transform(F.regexp_extract_all("text", F.lit(ANY), 0), lambda m: F.struct(
                                    m.alias("text"), units(m).alias("units"))).alias("found")),
        "personal_data")
    values = hits.select("place", F.explode(F.flatten(F.col("found.units"))).alias("unit")).select(
        "place", "unit.kind", "unit.value").withColumn("form", canonical(F.col("kind"), F.col("value")))
    codes = choose_codes(values.groupBy("kind", "form").agg(F.min("value").alias("value")), key)
    entry = F.struct(F.concat_ws("\x00", "kind", "form"), "code")
    by_row = (values.select("place", "kind", "form").distinct().join(codes, ["kind", "form"])
              .groupBy("place").agg(F.map_from_entries(F.collect_list(entry)).alias("codes")))

    def replaced(match: Column) -> Column:
        def made(unit: Column) -> Column:
            name = F.concat_ws("\x00", unit["kind"], canonical(unit["kind"], unit["value"]))
            return stand_in(unit["kind"], unit["value"], F.col("codes")[name])

        # A name is put together from all its new words at once, so that none is looked for in another.
        first = match["units"][0]
        return (F.when(F.size(match["units"]) == 0, match["text"])
                .when(first["kind"].isin(*NAMES), F.concat_ws(
                    " ", F.substring_index(match["text"], " ", 1),
                    F.array_join(F.transform(match["units"], made), " ")))
                .otherwise(F.replace(match["text"], first["value"], made(first))))

    gaps = F.transform(F.split("row.text", ANY, -1), lambda gap: without_names(gap, F.col("codes")))
    text = F.array_join(F.flatten(F.zip_with(
        gaps, F.transform("found", replaced),
        lambda gap, made: F.array(gap, F.coalesce(made, F.lit(""))))), "")
    # A text may hold nothing but numbers that turned out to be no cards: it has no codes.
    text = F.when(F.col("codes").isNull(), F.col("row.text")).otherwise(text)
    changed = hits.join(by_row, "place", "left").select(F.col("row").withField("text", text).alias("row"))
    return docs.filter(~has).unionByName(changed.select("row.*"))
