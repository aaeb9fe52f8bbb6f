"""Personal data in texts: e-mail addresses, network addresses, card and phone numbers.

Four patterns find what has a checkable form. What they miss is learned from context: a found
identifier's shape and the word before it make a lexical pattern, and whatever else in the corpus
stands in the same pattern is a candidate. Patterns and candidates score each other over a few rounds,
and candidates in patterns of high confidence are reported as `context`.

A shape leaves out how an identifier is written. For numbers it is the lengths of their groups of
digits, whatever separates these, with and without a phone number's country code. For e-mail addresses
it is the number of labels and the top-level domain, and "ann at example dot org" has the same shape
as the address it spells. All of it is DataFrame operations; the corpus is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.scratch import Scratch
from tripwise.llm.spans import matches

KINDS = ("email", "ip", "card", "phone")
LEARNED = "context"

#: Possessive forms and the starts of runs keep matching linear in the length of a text.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Groups of digits with what may separate them, and one such group.
_NUMBERS = r"[0-9(][0-9\x20()./-]*+"
_GROUP = r"\([0-9]++\)|[0-9]++"
#: Digits of the shortest network address and of the longest card number.
_DIGITS = (4, 19)
#: An @ that is spelled out or set apart, and the two to five labels after it.
_LABELS = r"[A-Za-z0-9-]++(?:(?:\x20dot\x20|\.|\x20(?!dot\x20))[A-Za-z0-9-]++){1,4}"
_AT = rf"(?:\x20(?:[aA][tT]\x20|@\x20?)|\x20?[(\[][aA][tT][)\]]\x20?|@\x20)(?=({_LABELS}))"

#: Rounds in which patterns and candidates score each other.
ROUNDS = 3
#: Distinct known identifiers that a pattern needs, and the confidence from which it finds new ones.
SUPPORT = 5
CONFIDENCE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of those before it."""

    def worth(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    each = F.transform(F.split(F.reverse(digits), "(?!^)(?=.)"), worth)
    return F.aggregate(each, F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _groups(digits: Column) -> Column:
    """The shape of a number: its groups of digits, with 9 for each digit."""
    return F.trim(F.regexp_replace(F.translate(digits, "012345678+()./-", "999999999      "), "\\x20+", " "))


def _before(left: Column) -> Column:
    """The last word of a text, or its shape if it is a number."""
    return F.translate(F.lower(F.regexp_extract(left, r"([\p{L}\p{N}]++)[^\p{L}\p{N}]*+$", 1)), "012345678", "999999999")


def _pattern(before: Column, shape: Column) -> Column:
    return F.concat_ws("|", before, shape)


def _address(labels: Column) -> Column:
    """The shape of an e-mail address, from the labels of its domain."""
    return F.concat(F.lit("@"), F.size(labels).cast("string"), F.lit("."), F.lower(F.element_at(labels, -1)))


def _seeds(kind: str, m: Column) -> Column:
    """The patterns in which a found identifier stands, each with the identifier's value."""

    def seed(shape: Column, value: Column) -> Column:
        return F.struct(_pattern(_before(m["left"]), shape).alias("pattern"), F.xxhash64(value).alias("value"))

    if kind == "email":
        labels = F.split(F.substring_index(m["value"], "@", -1), r"\.")
        return F.array(seed(_address(labels), F.lower(m["value"])))
    forms = [m["value"]]
    if kind == "phone":
        forms.append(F.regexp_replace(m["value"], r"^\+[0-9]{1,3}[^0-9]+", ""))
    return F.array(*[seed(_groups(form), _digits(form)) for form in forms])


def _known(text: Column) -> Column:
    """The spans of the four patterns, with their seeds."""
    needs = {"email": text.contains("@"), "phone": text.contains("+")}
    seeds = "array<struct<pattern:string,value:bigint>>"
    none = F.expr(f"cast(array() as array<struct<kind:string,start:bigint,end:bigint,seeds:{seeds}>>)")

    def spans(kind: str) -> Column:
        found = F.filter(matches(text, _PATTERNS[kind]), lambda m: m.isNotNull() & _valid(kind, m["value"]))
        found = F.transform(
            found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"], _seeds(kind, m).alias("seeds"))
        )
        return F.when(needs.get(kind, text.rlike("[0-9]")), found).otherwise(none)

    return F.concat(*[spans(kind) for kind in KINDS])


def _numbers(text: Column) -> Column:
    """Runs of groups of digits: start, the word before, and the groups."""
    long_enough = F.filter(matches(text, _NUMBERS), lambda m: m.isNotNull() & (F.length(_digits(m["value"])) >= _DIGITS[0]))
    found = F.transform(long_enough, lambda m: F.struct(m["start"], _before(m["left"]).alias("before"), m["value"]))
    return F.when(text.rlike("[0-9]{2}|[0-9][^0-9]{1,3}[0-9]"), found)


def _spelled(text: Column) -> Column:
    """Places that may spell an e-mail address: start, the word before, the name, the @ and what follows."""
    following = F.regexp_extract_all(text, F.lit(_AT), F.lit(1))

    def place(m: Column, labels: Column) -> Column:
        name = F.regexp_extract(m["left"], r"[A-Za-z0-9._%+-]++$", 0)
        rest = F.left(m["left"], F.length(m["left"]) - F.length(name))
        # Without a word between this @ and the one before it, that one is the word before.
        before = F.when((F.trim(rest) == "") & (m["start"] > F.length(m["left"])), "at").otherwise(_before(rest))
        return F.when(
            m.isNotNull() & (name != ""),
            F.struct(
                (m["start"] - F.length(name)).alias("start"),
                before.alias("before"),
                F.lower(name).alias("name"),
                m["end"].alias("domain"),
                labels.alias("labels"),
            ),
        )

    found = F.filter(F.zip_with(matches(text, _AT), following, place), lambda place: place.isNotNull())
    return F.when(text.rlike(r"[\x20(\[][aA][tT][\x20)\]]|\x20@|@\x20"), found)


def _free(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """The candidates that overlap no known span of their row.

    Both are walked in order of start, so that a text with many of each takes no longer than others."""
    spans = candidates.withColumns({"from": F.lit(None).cast("long"), "to": F.lit(None).cast("long")}).unionByName(
        known.select("row", "start", F.col("start").alias("from"), F.col("end").alias("to")), allowMissingColumns=True
    )
    by_start = Window.partitionBy("row").orderBy("start")
    reached = F.max("to").over(by_start.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    # Downward, a window that ends at the current row is a running one.
    following = F.min("from").over(Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    placed = spans.withColumns({"reached": reached, "following": following})
    free = F.coalesce(F.col("reached") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("following") >= F.col("end"), F.lit(True))
    return placed.where(F.col("from").isNull() & free).select(candidates.columns)


def _number_candidates(numbers: Column) -> Column:
    """Every sequence of neighbouring groups that has as many digits as an identifier."""

    def of_run(run: Column) -> Column:
        groups = F.filter(matches(run["value"], _GROUP), lambda g: g.isNotNull())
        groups = F.transform(groups, lambda g: F.struct(g["start"], g["end"], _digits(g["value"]).alias("digits")))
        return F.transform(F.array(groups), lambda groups: F.flatten(F.transform(groups, lambda g, at: from_group(run, groups, g, at))))[0]

    def from_group(run: Column, groups: Column, first: Column, at: Column) -> Column:
        before = F.when(at == 0, run["before"]).otherwise(_groups(F.get(groups, at - 1)["digits"]))
        ahead = F.slice(groups, at + 1, F.lit(_DIGITS[1]))

        def up_to(last: Column, count: Column) -> Column:
            digits = F.transform(F.slice(ahead, F.lit(1), count + 1), lambda g: g["digits"])
            return F.struct(
                (run["start"] + first["start"]).alias("start"),
                (run["start"] + last["end"]).alias("end"),
                F.array_join(digits, "").alias("digits"),
                _pattern(before, _groups(F.array_join(digits, " "))).alias("pattern"),
            )

        return F.filter(F.transform(ahead, up_to), lambda c: F.length(c["digits"]).between(*_DIGITS))

    found = F.flatten(F.transform(numbers, of_run))
    return F.transform(found, lambda c: F.struct(c["start"], c["end"], c["pattern"], F.xxhash64(c["digits"]).alias("value")))


def _spelled_candidates(spelled: Column) -> Column:
    """Each spelled address with two, three, four and five labels, as far as there are as many."""

    def of_place(place: Column) -> Column:
        def with_labels(more: int) -> Column:
            domain = F.regexp_extract(place["labels"], "^" + _LABELS.replace("{1,4}", f"{{{more}}}"), 0)
            labels = F.split(domain, r"\x20dot\x20|\.|\x20")
            return F.when(
                domain != "",
                F.struct(
                    place["start"],
                    (place["domain"] + F.length(domain)).alias("end"),
                    _pattern(place["before"], _address(labels)).alias("pattern"),
                    F.xxhash64(F.concat(place["name"], F.lit("@"), F.lower(F.array_join(labels, ".")))).alias("value"),
                ),
            )

        return F.array(*[with_labels(more) for more in range(1, 5)])

    return F.filter(F.flatten(F.transform(spelled, of_place)), lambda c: c.isNotNull())


def confident_patterns(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Patterns that mostly hold identifiers, from (pattern, value, known) rows.

    A pattern's confidence is the mean score of its distinct values. A value scores 1 if it is known
    and otherwise as the most confident of its patterns that hold enough known values."""
    known = F.max(F.col("known").cast("double"))
    graph = scratch.keep(edges.groupBy("pattern", "value").agg(known.alias("known")))
    scores = graph.groupBy("value").agg(F.max("known").alias("score"))
    for last in [False] * (ROUNDS - 1) + [True]:
        patterns = (
            graph.join(scores, "value")
            .groupBy("pattern")
            .agg(F.avg("score").alias("confidence"), F.sum("known").alias("support"))
            .where(F.col("support") >= SUPPORT)
        )
        if last:
            return patterns.where(F.col("confidence") >= CONFIDENCE).select("pattern")
        scores = (
            graph.join(patterns, "pattern", "left")
            .groupBy("value")
            .agg(F.greatest(F.max("known"), F.coalesce(F.max("confidence"), F.lit(0.0))).alias("score"))
        )


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Returns per document its id under id_column, and spans: kind, start and end of each find.

    Kinds are email, ip, card, phone and context. A null text counts as empty and has no spans.
    Rows that repeat an id, or have none, are searched each on its own; an empty table gives an
    empty result."""
    scratch = Scratch(documents.sparkSession, "personal_data")
    text = F.coalesce(F.col("text"), F.lit(""))
    found = scratch.keep(
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).select(
            "id",
            F.monotonically_increasing_id().alias("row"),
            _known(text).alias("known"),
            _numbers(text).alias("numbers"),
            _spelled(text).alias("spelled"),
        )
    )
    seeds = scratch.keep(found.select(F.explode("known.seeds").alias("seeds")).select(F.inline("seeds")).distinct())
    # Only patterns with enough known identifiers can find new ones.
    supported = scratch.keep(seeds.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= SUPPORT).select("pattern"))
    numbers = found.select("row", F.inline(_number_candidates(F.col("numbers"))))
    spelled = found.select("row", F.inline(_spelled_candidates(F.col("spelled"))))
    taken = found.select("row", F.explode("known").alias("k")).select("row", "k.start", "k.end")
    candidates = scratch.keep(_free(numbers.unionByName(spelled).join(supported, "pattern", "left_semi"), taken))
    edges = seeds.withColumn("known", F.lit(True)).unionByName(
        candidates.select("pattern", "value").withColumn("known", F.lit(False))
    )
    patterns = confident_patterns(edges, scratch)
    # Of candidates within each other, the longest is reported.
    wider = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    learned = (
        candidates.join(patterns, "pattern", "left_semi")
        .withColumn("reached", F.max("end").over(wider))
        .where("reached is null or end > reached")
        .groupBy("row")
        .agg(F.collect_list(F.struct(F.lit(LEARNED).alias("kind"), "start", "end")).alias("learned"))
    )
    known = F.transform("known", lambda k: F.struct(k["kind"], k["start"], k["end"]))
    spans = F.when(F.col("learned").isNull(), known).otherwise(F.concat(known, "learned"))
    return found.join(learned, "row", "left").select(F.col("id").alias(id_column), spans.alias("spans"))
