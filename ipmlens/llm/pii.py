"""Personal data in texts: direct identifiers, and the words that give them away.

Emails, IP addresses, card numbers and phone numbers are found by their form.
Removing them is not enough when other words of the text still say what stood there. How much a
word discloses is estimated from the whole corpus: the pointwise mutual information between the
word and an identifier (or any identifier of a kind) in one document, as a share of the
information that the identifier itself carries. One means the word never occurs without it.
Words above the thresholds are generalised, or removed when they disclose nearly
everything, wherever they occur.

Everything runs as SQL expressions; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of an identifier's information from which a word is generalised, and from which it is removed.
GENERALISE_AT = 0.9
REMOVE_AT = 0.98
#: Different texts in which a word must meet an identifier or a kind; copies of one text count once.
MIN_TEXTS = 5
#: Words sent to every task for counting; more are counted by a shuffle.
BROADCAST_WORDS = 100_000

# The patterns start only where a longer match could not have started earlier, and
# never give characters back, so long runs without a match take linear time. ``\\G`` is
# the end of the match before.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
_CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
PATTERNS = {"email": _EMAIL, "ip": _IP, "card": _CARD, "phone": _PHONE}
_ANY = "|".join((_EMAIL, _PHONE, _CARD, _IP))
_MAY_HOLD = "[0-9]|@"

_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"
#: What replaces an identifier, and a word that hints at one.
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[DETAIL]", "removed": ""}

_WORD = r"\p{L}++"
_FOUND = "array<struct<kind:string,start:int,end:int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a number's check digit is right."""
    backwards = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(backwards, lambda d, i: F.when(i % 2 == 1, F.translate(d, "0123456789", "0246813579"))
                          .otherwise(d).cast("int"))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(_IP_PARTS)
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _pieces(text: Column, pattern: str | Column) -> Column:
    """The text as pairs of a gap and the match after it; the last match is null."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))


def _spans(text: Column, kind: str) -> Column:
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(F.coalesce(piece["hit"], F.lit("")))
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"))
        keep = piece["hit"].isNotNull() & _valid(kind, piece["hit"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["found"], F.array(span))).otherwise(
            state["found"]).alias("found"))

    return F.aggregate(_pieces(text, PATTERNS[kind]), start, step, lambda state: state["found"])


def identifier_spans(text: Column) -> Column:
    """Spans (``kind``, ``start``, ``end``) of the identifiers in a text, by kind, then start.

    Matches of one kind never overlap. Places count code points; ``end`` is the
    first one after the match. A null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast(_FOUND)
    has = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    return F.concat(*(F.when(has[k], _spans(text, k)).otherwise(none) if k in has else _spans(text, k)
                      for k in PATTERNS))


def _words(text: Column) -> Column:
    """The different words of a text outside its identifiers, as written."""
    outside = F.when(text.rlike(_MAY_HOLD), F.regexp_replace(text, _ANY, " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(outside, F.lit(_WORD), F.lit(0)))


def _lower_words(text: Column) -> Column:
    return F.array_distinct(F.transform(_words(text), F.lower))


def _joined_with(words: DataFrame, few: DataFrame, size: int) -> DataFrame:
    return words.join(F.broadcast(few) if size <= BROADCAST_WORDS else few, "word")


def telling_words(docs: DataFrame) -> DataFrame:
    """Words that disclose an identifier or a kind of identifier: ``word`` (lower case) and ``share``."""
    texts = docs.select("text").where("text is not null")
    found = texts.where(F.col("text").rlike(_MAY_HOLD)).withColumn("spans", identifier_spans(F.col("text"))).where(
        F.size("spans") > 0)
    values = F.transform("spans", lambda s: F.lower(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    held = found.select(
        F.xxhash64("text").alias("text_key"), _lower_words(F.col("text")).alias("words"),
        F.array_distinct(F.concat(F.transform("spans", lambda s: s["kind"]), values)).alias("secrets")).groupBy(
        "text_key").agg(F.count("*").alias("copies"), F.first("words").alias("words"),
                        F.first("secrets").alias("secrets")).checkpoint()
    # Secrets that stand in the same texts meet the same words equally often, so one of them is enough.
    places = held.select("text_key", "copies", F.explode("secrets").alias("secret"))
    sets = places.groupBy("secret").agg(
        F.count("*").alias("texts"), F.sum("copies").alias("held"), F.bit_xor("text_key").alias("a"),
        F.bit_xor(F.xxhash64("text_key")).alias("b")).where(F.col("texts") >= MIN_TEXTS).groupBy(
        "texts", "held", "a", "b").agg(F.min("secret").alias("secret")).select("secret", "held")
    pairs = places.select("text_key", "secret").join(sets, "secret").join(
        held.select("text_key", "copies", "words"), "text_key").select(
        "secret", "held", "copies", F.explode("words").alias("word")).groupBy("secret", "held", "word").agg(
        F.count("*").alias("texts"), F.sum("copies").alias("together")).where(
        F.col("texts") >= MIN_TEXTS).checkpoint()
    asked = pairs.select("word").distinct()
    size = asked.count()
    counts = _joined_with(texts.select(F.explode(_lower_words(F.col("text"))).alias("word")), asked, size).groupBy(
        "word").agg(F.count("*").alias("times"))
    # ln p(secret | word) / p(secret), as a share of -ln p(secret).
    information = F.log(F.lit(float(max(texts.count(), 1))) / F.col("held"))
    share = 1 + F.try_divide(F.log(F.col("together") / F.col("times")), information)
    # So many meetings must not be expected by chance for any of the words asked about.
    return pairs.join(counts, "word").where(F.col("texts") * information > F.log(F.lit(float(size + 1)))).groupBy(
        "word").agg(F.max(share).alias("share")).where(F.col("share") >= GENERALISE_AT)


def disclosing_words(docs: DataFrame) -> DataFrame:
    """The telling words of every text that has some: ``doc_id``, ``text_key``, ``levels``.

    ``levels`` maps each word, as written, to ``term`` (to generalise) or ``removed``.
    """
    telling = telling_words(docs).checkpoint()
    forms = docs.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.explode(_words(F.col("text"))).alias("form")).withColumn(
        "word", F.lower("form"))
    level = F.when(F.col("share") >= REMOVE_AT, "removed").otherwise("term")
    return _joined_with(forms, telling, telling.count()).groupBy("doc_id", "text_key").agg(
        F.map_from_entries(F.collect_set(F.struct("form", level))).alias("levels"))


def _term_spans(text: Column, levels: Column) -> Column:
    """Spans of the words that are keys of ``levels``, each with its value as kind."""
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.map_keys(levels), "|"), F.lit(r")(?!\p{L})"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(F.coalesce(piece["hit"], F.lit("")))
        span = F.struct(F.element_at(levels, piece["hit"]).alias("kind"), begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(piece["hit"].isNotNull(), F.concat(
            state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    return F.aggregate(_pieces(text, pattern), start, step, lambda state: state["found"])


def personal_data(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with ``found``, its identifiers, and ``terms``, the words that disclose one.

    All columns stay; ``found`` and ``terms`` replace columns of those names. Null and empty
    texts have neither. ``terms`` has every place of a telling word outside the identifiers.
    Repeated rows each get their own.
    """
    words = disclosing_words(docs).withColumnRenamed("doc_id", "term_doc")
    same = F.col("doc_id").eqNullSafe(F.col("term_doc")) & (F.xxhash64("text") == F.col("text_key"))
    kept = [c for c in docs.columns if c not in ("found", "terms")]
    none = F.array().cast(_FOUND)
    spans = docs.select(*kept).join(words, same, "left").select(
        *kept, identifier_spans(F.col("text")).alias("found"),
        F.when(F.col("levels").isNull(), none).otherwise(_term_spans(F.col("text"), F.col("levels"))).alias("terms"))
    return spans.withColumn("terms", F.filter("terms", lambda t: ~F.exists(
        "found", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))))


def terms_by_kind(terms: Column) -> Column:
    """Spans of words to generalise, then those of words to remove, each in the order given."""
    return F.concat(F.filter(terms, lambda s: s["kind"] == "term"), F.filter(terms, lambda s: s["kind"] == "removed"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with a label for every span; overlapping spans share the label of the first."""
    label = F.create_map(*(F.lit(x) for pair in LABELS.items() for x in pair))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            fresh, F.concat(state["out"], between, label[span["kind"]])).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(ordered, start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(rest)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers replaced by labels, and disclosing words generalised or removed."""
    spans = F.concat("found", "terms")
    return personal_data(docs).withColumn("text", redacted(F.col("text"), spans)).select(*docs.columns)
