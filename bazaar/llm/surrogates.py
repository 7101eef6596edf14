"""Personal data replaced by keyed surrogates of the same kind and form.

Found are e-mail addresses, phone numbers, payment cards with a valid check
digit, IP addresses, US social security numbers, IBANs, access keys and named
secrets, and people named with a title.  Where a document names someone with a
title, their full and last names without one are replaced in it too.

A surrogate depends on a secret key and the value alone, so one person or number
has the same surrogate in every document, however it is written there.
It keeps the form: digits stay digits, letters keep their case, separators stay.
Cards keep a valid check digit, addresses move to reserved names and ranges,
and people get a name of the same gender and script after the same title.

Two values never share a surrogate and no surrogate is a value of the corpus:
clashes are looked up, and all but one of those that clash draw again.

Only DataFrame and SQL functions are used.  Documents are matched once to list
the values and once to write the text; only distinct values are worked out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.columns import row_id, unused_name
from bazaar.session import ensure_checkpoint_dir

MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|Signor|г-н|господин|κύριος"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|г-жа|госпожа|κυρία"
OTHER_TITLES = "Dr|Prof"
TITLES = f"{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES}"

#: What each kind of value looks like.  The first kind that fits a value counts.
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"""(?<!\w)(?i:password|passwd|secret|token|api_key|apikey)(?-i)["']? {0,3}[=:] {0,3}["']?[A-Za-z0-9+/_=-]{8,}+""",
    "access_key": r"(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![\w]|\.[0-9])",
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "card": r"(?<![\w-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[.-])[0-9]{3,4}[ .-][0-9]{4}(?!\w)"
    r"|(?<![\w+])[0-9]{3} [0-9]{3} [0-9]{4}(?!\w)"
    r"|(?<![\w+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,4}(?!\w)",
    "person": rf"(?<!\w)(?:{TITLES})\.? \p{{Lu}}\p{{Ll}}+(?:[ -]\p{{Lu}}\p{{Ll}}+){{0,2}}",
}
VALUE = "|".join(KINDS.values())
#: What stands before a secret.
LABEL = r"""^\w+["']? *[=:] *["']?"""

#: Made-up given names by script and gender, and parts of surnames by script.
GIVEN = {
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Martin Noel Oscar Paul",
    ("latin", "f"): "Ada Berta Clara Dora Emma Flora Greta Helen Irma Julia Klara Laura Maria Nora Olga Paula",
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Фёдор",
    ("cyrillic", "f"): "Алла Белла Вера Галина Дарья Ева Жанна Зоя Инна Клара Лидия Мария Нина Ольга Полина Раиса",
    ("greek", "m"): "Άρης Βασίλης Γιώργος Δημήτρης Ηλίας Θάνος Ιάσονας Κώστας Λευτέρης Μάρκος Νίκος Πέτρος Σπύρος Τάσος Φώτης Χρήστος",
    ("greek", "f"): "Άννα Βάσω Γεωργία Δήμητρα Ελένη Ζωή Ηρώ Ιωάννα Κατερίνα Λουκία Μαρία Νίκη Ξένια Ρένα Σοφία Χαρά",
}
SURNAME_PARTS = {
    "latin": "ba be do fa go ka le lo ma mi na no ra ri so ta",
    "cyrillic": "ба бе до фа го ка ле ло ма ми на но ра ри со та",
    "greek": "βα βε δο φα γο κα λε λο μα μι να νο ρα ρι σο τα",
}


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\u0001", F.lit(key), *parts), 512)


def _drawn(digest: Column, at: int | Column, count: int | Column) -> Column:
    """A number below ``count`` from four hex digits of a digest."""
    start = F.lit(at) if isinstance(at, int) else at
    return F.conv(F.substr(digest, F.pmod(start * 3, F.lit(124)) + 1, F.lit(4)), 16, 10).cast("int") % count


def kind_of(value: Column) -> Column:
    """The kind of a value that ``VALUE`` found; null for digits that are no card after all."""
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        fits = value.rlike(f"^(?:{pattern})$")
        if name == "card":
            fits &= F.expr("luhn_check(regexp_replace(value, '[^0-9]', ''))")
        kind = F.when(fits, name).otherwise(kind)
    return kind


def canonical(kind: Column, value: Column) -> Column:
    """One text for all ways to write a value."""
    return (
        F.when(kind.isin("card", "phone", "ssn"), F.regexp_replace(value, "[^0-9]", ""))
        .when(kind == "secret", F.regexp_replace(value, LABEL, ""))
        .when(kind.isin("email", "person"), F.lower(F.regexp_replace(value, r"\.? ", " ")))
        .otherwise(F.regexp_replace(value, " ", ""))
    )


def _same_form(value: Column, digest: Column, keep: Column) -> Column:
    """``value`` with other digits and letters from place ``keep`` on."""
    lower, upper = F.lit("abcdefghijklmnopqrstuvwxyz"), F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    letters = F.when(value.rlike(r"""(?:^|[=: "'])[0-9a-f]+["']?$"""), 6).otherwise(26)

    def other(character: Column, at: Column) -> Column:
        # characters are numbered by letters and digits only, so that separators change nothing
        return (
            F.when(at < keep, character)
            .when(character.rlike("[0-9]"), _drawn(digest, at, 10).cast("string"))
            .when(character.rlike("[a-z]"), F.substr(lower, _drawn(digest, at, letters) + 1, F.lit(1)))
            .when(character.rlike("[A-Z]"), F.substr(upper, _drawn(digest, at, 26) + 1, F.lit(1)))
            .otherwise(character)
        )

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _person(key: str, value: Column, attempt: Column) -> Column:
    """Another name after the same title.  Each part of a name has its own surrogate, so short forms agree."""
    title = F.regexp_extract(value, rf"^(?:{TITLES})\.? ", 0)
    gender = F.when(title.rlike(f"^(?:{FEMALE_TITLES})\\b"), "f").when(title.rlike(f"^(?:{MALE_TITLES})\\b"), "m")
    parts = F.split(F.substr(value, F.length(title) + 1), "[ -]")
    script = F.when(value.rlike(r"\p{IsCyrillic}{2}\P{IsCyrillic}*$"), "cyrillic").when(value.rlike(r"\p{IsGreek}{2}\P{IsGreek}*$"), "greek").otherwise("latin")
    last = F.element_at(parts, -1)
    digest = _digest(key, F.lit("surname"), F.lower(last), F.when(attempt > 0, attempt.cast("string")))
    surname, given = F.lit(""), F.lit("")
    for name, text in SURNAME_PARTS.items():
        syllables = F.array(*map(F.lit, text.split()))
        made = F.initcap(F.concat(*[F.get(syllables, _drawn(digest, i, 16)) for i in range(5)]))
        surname = F.when(script == name, made).otherwise(surname)
    first = _digest(key, F.lit("given"), F.lower(F.get(parts, F.lit(0))))
    sure = F.coalesce(gender, F.when(_drawn(first, 9, 2) == 0, "f").otherwise("m"))
    for (name, sex), text in GIVEN.items():
        names = F.array(*map(F.lit, text.split()))
        given = F.when((script == name) & (sure == sex), F.get(names, _drawn(first, 0, 16))).otherwise(given)
    return F.concat(title, F.when(F.size(parts) > 1, F.concat(given, F.lit(" "))).otherwise(""), surname)


def untitled(value: Column, other: Column) -> Column:
    """The ways to write a person's name without the title, each with its replacement."""
    name, new = (F.regexp_replace(x, rf"^(?:{TITLES})\.? ", "") for x in (value, other))
    parts = F.split(name, "[ -]")
    last = F.element_at(parts, -1)
    forms = [(name, new), (F.concat_ws(" ", F.get(parts, F.lit(0)), last), new), (last, F.element_at(F.split(new, " "), -1))]
    return F.array(*[F.struct(form.alias("name"), made.alias("other")) for form, made in forms])


def surrogate(key: str, kind: Column, value: Column, canon: Column, attempt: Column) -> Column:
    """The replacement of a value on the given attempt, in the form in which the value is written."""
    digest = _digest(key, kind, canon, attempt.cast("string"))
    label = F.length(F.regexp_extract(value, LABEL, 0))
    keep = F.when(kind == "secret", label).when(kind.isin("access_key", "iban"), 4).when(value.startswith("+"), 2).when(kind == "card", 1).otherwise(0)
    # digits are drawn for the bare number, then put between the separators of the value
    same = _same_form(value, digest, keep)
    bare = _same_form(canon, digest, F.when(kind == "card", 1).when(value.startswith("+"), 1).otherwise(0))
    body = F.substr(bare, F.lit(1), F.length(bare) - 1)
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))
    number = F.when(kind == "card", F.concat(body, F.get(check, F.lit(0)).cast("string"))).otherwise(bare)
    digits = F.regexp_replace(value, "[0-9]", "0")
    spread = F.aggregate(
        F.split(digits, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("at")),
        lambda made, c: F.struct(
            F.concat(made["text"], F.when(c == "0", F.substr(number, made["at"], F.lit(1))).otherwise(c)).alias("text"),
            (made["at"] + F.when(c == "0", 1).otherwise(0)).alias("at"),
        ),
        lambda made: made["text"],
    )
    host = F.get(F.array(F.lit("example.com"), F.lit("example.org"), F.lit("example.net")), _drawn(digest, 30, 3))
    local = _same_form(F.rpad(F.regexp_extract(canon, "^[^@]+", 0), 8, "x0x0x0x0"), digest, F.lit(0))
    longer = _same_form(F.regexp_extract(canon, "^[^@]+", 0), digest, F.lit(0))
    local = F.when(F.length(longer) < 8, local).otherwise(longer)
    address = F.concat_ws(".", *[(_drawn(digest, i, 15 if i == 0 else 256) + (240 if i == 0 else 0)).cast("string") for i in range(4)])
    return (
        F.when(kind == "email", F.concat(local, F.lit("@"), host))
        .when(kind == "ip", address)
        .when(kind == "person", _person(key, value, attempt))
        .when(kind.isin("card", "phone", "ssn"), spread)
        .otherwise(same)
    )


def settle(spark: SparkSession, key: str, values: DataFrame) -> DataFrame:
    """``kind``, ``canon`` and ``attempt`` for distinct values (``kind``, ``canon``, ``value``) such that no surrogates clash."""
    ensure_checkpoint_dir(spark)
    known = values.groupBy("kind", "canon").agg(F.min("value").alias("value")).withColumn("attempt", F.lit(0)).checkpoint()
    taken = known.select("kind", F.col("canon").alias("made")).withColumn("real", F.lit(True))
    while True:
        made = canonical(F.col("kind"), surrogate(key, F.col("kind"), F.col("value"), F.col("canon"), F.col("attempt")))
        drawn = known.withColumn("made", made).join(taken, ["kind", "made"], "left")
        rank = F.expr("row_number() over (partition by kind, made order by attempt desc, canon)")
        judged = drawn.withColumn("again", F.coalesce("real", F.lit(False)) | (rank > 1))
        known = judged.select("kind", "canon", "value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"), "again").checkpoint()
        if not known.where("again").limit(1).count():
            return known.select("kind", "canon", "attempt")
        known = known.drop("again")


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of replaced values as ``n_replaced``.

    A null text stays null, a text without personal data stays as it is.  Rows
    equal in id and text are treated alike; a column ``n_replaced`` is replaced.
    """
    ensure_checkpoint_dir(spark)
    docs = docs.drop("n_replaced")
    listed = docs.select(row_id().alias("id"), F.xxhash64("text").alias("digest"), F.regexp_extract_all("text", F.lit(VALUE), F.lit(0)).alias("values"))
    found = listed.where("size(values) > 0").dropDuplicates(["id", "digest"]).select("id", "digest", F.posexplode("values").alias("at", "value")).checkpoint()
    distinct = found.select("value").distinct().withColumn("kind", kind_of(F.col("value")))
    distinct = distinct.withColumn("canon", canonical(F.col("kind"), F.col("value"))).checkpoint()
    settled = settle(spark, key, distinct.where("kind is not null"))
    other = surrogate(key, F.col("kind"), F.col("value"), F.col("canon"), F.col("attempt"))
    mapping = distinct.join(settled, ["kind", "canon"]).select("value", "kind", other.alias("other")).checkpoint()
    entry = F.struct("at", F.coalesce("other", "value").alias("other"), F.col("other").isNotNull().alias("changed"))
    names = F.when(F.col("kind") == "person", untitled(F.col("value"), F.col("other")))
    placed = found.join(mapping, "value", "left").select("id", "digest", entry.alias("entry"), names.alias("names"))
    id_, digest, entries, people, pattern = (unused_name(docs, x) for x in ("id_", "digest_", "entries_", "people_", "pattern_"))
    lists = placed.groupBy("id", "digest").agg(
        F.array_sort(F.collect_list("entry")).alias("entries"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("names"))), False).alias("people")
    )
    # in descending order, a name comes before those that it begins with
    either = F.array_join(F.transform("people", lambda person: person["name"]), "|")
    either = F.when(F.size("people") > 0, F.concat(F.lit(r"(?<![\p{L}\p{N}_])(?:"), either, F.lit(r")(?![\p{L}\p{N}_])")))
    lists = lists.select(F.col("id").alias(id_), F.col("digest").alias(digest), F.col("entries").alias(entries), F.col("people").alias(people), either.alias(pattern))
    joined = docs.withColumns({id_: row_id(), digest: F.xxhash64("text")}).join(lists, [id_, digest], "left")

    def mentions(part: Column) -> Column:
        return F.regexp_extract_all(part, F.col(pattern), F.lit(0))

    def renamed(part: Column) -> Column:
        new = F.transform(mentions(part), lambda name: F.get(F.filter(people, lambda person: person["name"] == name), F.lit(0))["other"])
        parts = F.zip_with(F.split(part, F.col(pattern), -1), new, lambda text, name: F.concat(text, F.coalesce(name, F.lit(""))))
        return F.when(F.col(pattern).isNull(), part).otherwise(F.array_join(parts, ""))

    between = F.split("text", VALUE, -1)
    text = F.array_join(F.zip_with(between, F.col(entries), lambda part, entry: F.concat(renamed(part), F.coalesce(entry["other"], F.lit("")))), "")
    again = F.when(F.col(pattern).isNotNull(), F.aggregate(between, F.lit(0), lambda sum_, part: sum_ + F.size(mentions(part)))).otherwise(0)
    count = F.coalesce(F.size(F.filter(entries, lambda entry: entry["changed"])) + again, F.lit(0))
    changed = joined.withColumns({"text": F.when(F.col(entries).isNull(), F.col("text")).otherwise(text), "n_replaced": F.greatest(count, F.lit(0)).cast("long")})
    return changed.select(*[F.col(f"`{c}`") for c in docs.columns], "n_replaced")
