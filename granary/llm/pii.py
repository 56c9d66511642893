"""Replaces personal data and secrets with keyed surrogates of the same kind and format.

Equal entities get equal surrogates everywhere, so references stay intact.
Numbers are permuted by a keyed Feistel network, which cannot map two numbers
of one length to the same surrogate; country codes stay, and card and account
numbers get valid check digits.  All other surrogates are checked for
collisions over the whole table.

Who knows the key can undo the numbers.  It is part of the query, so Spark's
plans and event logs must be kept as safe as the texts themselves.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.columns import pinned

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_WORD = r"\p{Lu}[\p{L}'’-]+"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
SECRET = r"(?<![0-9A-Za-z])(?=[0-9A-Fa-f]*[A-Fa-f])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])"
NUMBER = (r"\+\d[\d ()-]{7,17}\d|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{2,3}-\d{4}(?![\d-])"
          r"|(?<!\d)\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}(?!\d)|(?<!\d)\d{13,19}(?!\d)")
TOKEN = (r"(?<![\w-])(?:sk-[\w-]{20,200}|gh[a-z]_\w{36,200}|AKIA[0-9A-Z]{16}|AIza[\w-]{35}|xox[a-z]-[\w-]{10,200})(?![\w-])")
ACCOUNT = r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"
_GROUP = r"[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = rf"(?<![\w:])(?=[A-Fa-f:]*\d)(?:(?:{_GROUP}:){{7}}{_GROUP}|(?:{_GROUP}:){{1,6}}(?::{_GROUP}){{1,6}})(?![\w:])"
# Country codes of telephone numbers have one to three digits.
_COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Titles that tell a name's gender.
MALE = r"(?:Mr|Herr|Monsieur|Señor|Sr|Господин)\.? "
FEMALE = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа)\.? "
# Lower-case words that belong to the family name after them.
_PARTICLES = r"(?:(?:van|von|vom|zu|zum|zur|de|der|den|del|della|di|da|do|dos|du|la|le|ten|ter|bin|ibn|al|el|af|av) )"
# Initials keep their last dot only before another name, else it may end the sentence.
_INITIALS = rf"\p{{Lu}}(?:\.-?\p{{Lu}})*+(?:\.(?= {_PARTICLES}*\p{{Lu}})|(?!\p{{L}}))"
NAME = (rf"(?<!\p{{L}})(?:{MALE}|{FEMALE}){_PARTICLES}*(?:{_WORD}|{_INITIALS})"
        rf"(?: {_PARTICLES}*(?:{_WORD}|(?=\p{{Lu}}(?:\.| {_PARTICLES}*\p{{Lu}})){_INITIALS}))*+")
ENTITY = "|".join([EMAIL, LONG_ADDRESS, ADDRESS, SECRET, TOKEN, ACCOUNT, NUMBER, NAME])
# Entities whose surrogates come from a digest and could collide.
DIGESTED = "|".join([EMAIL, LONG_ADDRESS, SECRET, TOKEN, ACCOUNT, NAME])
SYLLABLES = {"latin": "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro sa se si so",
             "cyrillic": "ба бе би бо да де ди до ка ке ки ко ла ле ли ло ма ме ми мо на не ни но ра ре ри ро са се си со"}


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)


def _permuted(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """A keyed one-to-one map of number pairs below the given sizes."""
    def mixed(value: Column, step: Column, size: Column) -> Column:
        noise = F.conv(F.substring(_digest(key, step.cast("string"), size.cast("string"), value.cast("string")), 1, 14), 16, 10)
        return F.pmod(noise.cast("long"), size)

    def round_of(pair: Column, step: Column) -> Column:
        moved = F.pmod(pair["l"] + mixed(pair["r"], step, left_size), left_size)
        return pinned(moved, lambda l: F.struct(
            l.alias("l"), F.pmod(pair["r"] + mixed(l, -step, right_size), right_size).alias("r")))
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(4)), start, round_of)


def _permuted_digits(digits: Column, key: str) -> Column:
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = _permuted(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), size(half), size(rest), key)
    return pinned(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), rest, "0")))


def _number(entity: Column, key: str) -> Column:
    """The entity with new digits and everything else in place; long numbers that are no cards stay."""
    def with_digits(new: Column) -> Column:
        return F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(
            c.rlike(r"\d"), F.substr(new, F.length(F.regexp_replace(F.substr(entity, F.lit(1), i + 1), r"\D", "")), F.lit(1))
        ).otherwise(c)), "")

    def replaced(digits: Column) -> Column:
        long = (F.length(digits) >= 13) & ~entity.startswith("+")
        # A card's first digit tells the network and its last one checks the others.
        head = F.when(long, F.substring(digits, 1, 1)).when(
            entity.startswith("+"), F.regexp_extract(digits, _COUNTRY, 0)).otherwise("")
        core = F.substr(digits, F.length(head) + 1, F.length(digits) - F.length(head) - long.cast("int"))
        checked = lambda n: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(
            n, d.cast("string"))), lambda full: F.call_function("luhn_check", full))[0]
        new = pinned(F.concat(head, _permuted_digits(core, key)), lambda n: F.when(long, checked(n)).otherwise(n))
        return F.when(long & ~F.call_function("luhn_check", digits), entity).otherwise(pinned(new, with_digits))
    return pinned(F.regexp_replace(entity, r"\D", ""), replaced)


def _masked(entity: Column, key: str, kept: int, letters: int = 26) -> Column:
    """Letters and digits after the first ``kept`` characters replaced, each by one of its own sort."""
    noise = F.concat(*[F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(i)), entity), 512) for i in range(2)])

    def replaced(n: Column) -> Column:
        def other(c: Column, i: Column) -> Column:
            drawn = F.conv(F.substr(n, 1 + (2 * i) % 256, F.lit(2)), 16, 10).cast("int")
            shifted = lambda first: F.char(F.lit(ord(first)) + drawn % letters)
            return (F.when((i < kept) | c.rlike("[^0-9A-Za-z]"), c).when(c.rlike("[0-9]"), (drawn % 10).cast("string"))
                    .when(c.rlike("[A-Z]"), shifted("A")).otherwise(shifted("a")))
        return F.array_join(F.transform(F.split(entity, ""), other), "")
    return pinned(noise, replaced)


def _account_check(plain: Column) -> Column:
    """The remainder by 97 that tells a valid account number, with its first four characters at the end."""
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda sum_, c: F.when(
        c.rlike("[0-9]"), (sum_ * 10 + F.ascii(c) - 48) % 97).otherwise((sum_ * 100 + F.ascii(c) - 55) % 97))


def _account(entity: Column, key: str) -> Column:
    """A valid account number of the same country and spacing; what is no account number stays."""
    plain = lambda x: F.replace(x, F.lit(" "), F.lit(""))

    def checked(new: Column) -> Column:
        zeros = F.concat(F.substring(new, 1, 2), F.lit("00"), F.substr(new, F.lit(5)))
        return F.concat(F.substring(new, 1, 2), F.lpad((98 - _account_check(plain(zeros))).cast("string"), 2, "0"), F.substr(new, F.lit(5)))
    return F.when(_account_check(plain(entity)) != 1, entity).otherwise(pinned(_masked(entity, key, 4), checked))


def _address(entity: Column, key: str) -> Column:
    octet = lambda i: F.split(entity, r"\.")[i].cast("long")
    size = F.lit(65536).cast("long")
    return pinned(_permuted(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), size, size, key),
                  lambda p: F.concat_ws(".", *[x.cast("string") for x in (
                      F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256)]))


def _spoken(digest: Column, first: int, count: int, script: str) -> Column:
    """A capitalised name of ``count`` syllables taken from a hexadecimal digest."""
    known = F.split(F.lit(SYLLABLES[script]), " ")
    return F.initcap(F.concat(*[known[F.conv(F.substring(digest, first + 2 * i, 2), 16, 10).cast("int") % 32]
                                for i in range(count)]))


def _untitled(entity: Column) -> Column:
    return F.regexp_replace(entity, f"^(?:{MALE}|{FEMALE})", "")


def _family(name: Column) -> Column:
    return F.regexp_extract(name, f"(?<![^ ]){_PARTICLES}*[^ ]+$", 0)


def _name(entity: Column, key: str, syllables: int) -> Column:
    title = F.regexp_extract(entity, f"^({MALE}|{FEMALE})", 1)
    female = title.rlike(f"^{FEMALE}")

    def built(name: Column) -> Column:
        # The family name alone decides its surrogate, so "Ms A. Smith" and "Ms Smith" stay one family.
        # The whole name decides the given name, so "Mr John Smith" and "Mr Peter Smith" stay two people.
        digests = F.struct(_digest(key, _family(name)).alias("family"), _digest(key, F.lit("given"), name).alias("given"))

        def written(d: Column, script: str, endings: tuple[str, str]) -> Column:
            given = F.concat(_spoken(d["given"], 1, syllables - 3, script), F.when(female, endings[0]).otherwise(endings[1]))
            return F.concat(title, F.when(name != _family(name), F.concat(given, F.lit(" "))).otherwise(""),
                            _spoken(d["family"], 1, syllables, script))
        return pinned(digests, lambda d: F.when(name.rlike(r"\p{IsCyrillic}"), written(d, "cyrillic", ("на", "н")))
                      .otherwise(written(d, "latin", ("na", "n"))))
    return pinned(_untitled(entity), built)


def _salted(secret: str, syllables: int) -> str:
    return f"{secret}/{syllables}"


def _digested(entity: Column, secret: str, syllables: int) -> Column:
    """The replacement of an entity of a kind in ``DIGESTED``."""
    key = _salted(secret, syllables)
    return (F.when(entity.contains("@"), F.concat(F.lit("user."), F.substring(_digest(key, F.lower(entity)), 1, 20), F.lit("@example.org")))
            .when(entity.rlike(f"^(?:{SECRET})$"), pinned(
                F.substr(_digest(key, F.lower(entity)), F.lit(1), F.length(entity)),
                lambda s: F.when(entity == F.upper(entity), F.upper(s)).otherwise(s)))
            .when(entity.rlike(f"^(?:{TOKEN})$"), _masked(entity, key, 4))
            .when(entity.rlike(f"^(?:{ACCOUNT})$"), _account(entity, key))
            .when(entity.rlike(f"^(?:{LONG_ADDRESS})$"), _masked(entity, key, 0, letters=6))
            .otherwise(_name(entity, key, syllables)))


def surrogate(entity: Column, secret: str, syllables: int = 6) -> Column:
    """The replacement of one detected entity."""
    key = _salted(secret, syllables)
    return (F.when(entity.rlike(f"^{ADDRESS}$"), _address(entity, key))
            .when(entity.rlike(f"^(?:{NUMBER})$") & ~entity.rlike(f"^(?:{SECRET})$"), _number(entity, key))
            .otherwise(_digested(entity, secret, syllables)))


def collisions(docs: DataFrame, key: str, syllables: int) -> int:
    """How many surrogates stand for more than one entity, family names counted on their own."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(DIGESTED), F.lit(0))).alias("old")).distinct()
    pairs = found.select("old", _digested(F.col("old"), key, syllables).alias("new"))
    named = F.col("old").rlike(f"^(?:{MALE}|{FEMALE})")
    old, new = _untitled(F.col("old")), _untitled(F.col("new"))
    both = F.when(named, F.array(F.struct(old.alias("old"), new.alias("new")), F.struct(
        _family(old).alias("old"), F.element_at(F.split(new, " "), -1).alias("new")))).otherwise(
        F.array(F.struct(F.lower("old").alias("old"), F.lower("new").alias("new"))))
    return (pairs.select(F.inline(both)).groupBy("new").agg(F.count_distinct("old").alias("n"))
            .filter("n > 1").count())


def _later_mentions(text: Column, found: Column, key: str, syllables: int) -> Column:
    """Names that stood after a title replaced where they stand without one, whole or as the family name."""
    names = F.filter(F.array_distinct(found), lambda hit: hit.rlike(f"^(?:{MALE}|{FEMALE})"))

    def replaced(text: Column, name: Column) -> Column:
        def everywhere(text: Column, old: Column, new: Column) -> Column:
            pattern = F.concat(F.lit(r"(?<!\p{L})\Q"), old, F.lit(r"\E(?!\p{L})"))
            return F.when(F.length(old) > 2, F.regexp_replace(text, pattern, new)).otherwise(text)
        old, new = _untitled(name), _untitled(_name(name, _salted(key, syllables), syllables))
        return pinned(F.struct(old.alias("old"), new.alias("new")), lambda n: everywhere(
            everywhere(text, n["old"], n["new"]), _family(n["old"]), F.element_at(F.split(n["new"], " "), -1)))
    return F.aggregate(names, text, replaced)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; all other columns are unchanged.

    Names are found after a title, and from then on without one in the same
    text.  Surrogate names grow by a syllable, and all digests change, until no
    two entities share a surrogate; if that never happens an error is raised.
    NULL and empty texts stay as they are.  ``key`` must be kept secret.
    """
    syllables = 6
    while collisions(docs, key, syllables):
        syllables += 1
        if syllables > 16:
            raise ValueError("surrogates collide")
    parts = F.split("text", ENTITY, -1)
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    text = pinned(found, lambda hits: _later_mentions(F.array_join(F.transform(parts, lambda part, i: F.concat(
        part, F.coalesce(pinned(F.get(hits, i), lambda hit: surrogate(hit, key, syllables)), F.lit("")))), ""),
        hits, key, syllables))
    return docs.withColumn("text", F.when(F.col("text").rlike(ENTITY), text).otherwise(F.col("text")))


KEY_SETTING = "spark.granary.surrogateKey"


def surrogate_key(spark: SparkSession) -> str:
    """The session's secret key, or a random one: then surrogates differ from run to run."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without personal data."""
    return pseudonymise(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), surrogate_key(spark))
