"""Personal data in documents, and the words that give it away.

Patterns find email addresses, IP addresses, card numbers and phone numbers;
their values are the protected entities.  A word that stands near an entity
can still reveal it when the entity itself is gone.  How strongly it does is
estimated from the corpus: the pointwise mutual information of word and
entity, as a share of the entity's own information content.  Words over the
disclosure thresholds are generalised or removed as well.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.sieve import may_hold, sieve
from tripforge.sources.sinks import materialize

KINDS = ("email", "ip", "card", "phone")
# Each pattern takes the leftmost match and goes on after it.  Look-behinds
# and possessive repeats keep them linear on long runs of letters or digits
# without changing what they match; a card's number of digits (14 to 19) is
# part of its pattern, since a match always covers a whole run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Texts without this cannot match, which spares them the pattern.
NEEDS = {"email": "contains(text, '@')", "ip": "digits", "card": "digits", "phone": "contains(text, '+')"}
DIGITS = "regexp_replace(x.value, '[^0-9]', '')"
# The rule a match must also keep: parts of at most 255, the Luhn sum, and 10
# to 15 digits.
RULES = {
    "email": "true",
    "ip": r"rlike(x.value, r'^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$')",
    "card": f"""aggregate(transform(split(reverse({DIGITS}), ''), (d, i) -> if(i % 2 = 0, int(d), int(d) * 2 - if(int(d) > 4, 9, 0))), 0, (s, d) -> s + d) % 10 = 0""",
    "phone": f"length({DIGITS}) between 10 and 15",
}
SPAN = "array<struct<start:bigint,place:int,kind:string,end:bigint,value:string>>"


def spans_of(pattern: str, kind: str, place: int) -> str:
    """SQL for all matches of ``pattern`` (an SQL expression) in ``text``:
    the text between matches gives each match its position."""
    return f"""aggregate(
        zip_with(split(text, {pattern}, -1), regexp_extract_all(text, {pattern}, 0), (g, v) -> named_struct('gap', g, 'value', v)),
        named_struct('at', 0L, 'spans', cast(array() as {SPAN})),
        (a, x) -> named_struct(
            'at', a.at + length(x.gap) + coalesce(length(x.value), 0),
            'spans', if(x.value is null, a.spans, concat(a.spans, array(named_struct(
                'start', a.at + length(x.gap), 'place', {place}, 'kind', '{kind}', 'end', a.at + length(x.gap) + length(x.value), 'value', x.value))))),
        a -> a.spans)"""


def find_entities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """``id``, ``text`` (null: empty) and ``base``, the spans of personal data
    sorted by start, then kind.  Positions count code points.  Columns in
    ``carry`` stay with their row, together in ``carried``."""
    carried = [F.struct(*carry).alias("carried")] if carry else []
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), *carried).withColumn("digits", F.expr("rlike(text, '[0-9]{2}|[0-9][. -][0-9]')"))
    none = f"cast(array() as {SPAN})"
    for k, kind in enumerate(KINDS):
        found = spans_of(f"r'{PATTERNS[kind]}'", kind, k)
        rows = rows.withColumn(kind, F.expr(f"if({NEEDS[kind]}, filter({found}, x -> {RULES[kind]}), {none})"))
    return rows.select("id", "text", F.array_sort(F.concat(*KINDS)).alias("base"), *["carried"] * bool(carry))


def revealing_terms(found: DataFrame, reach: int = 60, support: int = 3, generalise: float = 0.8, remove: float = 0.95) -> DataFrame:
    """Words that reveal a protected entity, as (id, term, action) for each
    document that holds one.

    A word of any length counts as near an entity within ``reach`` signs of
    it.  Contexts that are equal count once, so copies of a document
    are no evidence.  ``disclosure`` is log(N n(t,e) / (n(t) n(e))) divided by
    log(N / n(e)), with document counts over the whole corpus; at ``generalise``
    or more the word is generalised, at ``remove`` or more it is removed.
    Words seen with an entity in fewer than ``support`` contexts are left alone.
    """
    near = found.where("size(base) > 0").select("id", "text", F.explode("base").alias("e")).selectExpr(
        "id",
        "lower(concat(e.kind, ':', e.value)) as entity",
        # A space stands for the text's start and end, which cut no word.
        f"""lower(concat(
            if(e.start <= {reach}, ' ', ''), substring(text, cast(greatest(e.start - {reach}, 0) + 1 as int), cast(least(e.start, {reach}) as int)), ' | ',
            substring(text, cast(e.end + 1 as int), {reach}), if(length(text) <= e.end + {reach}, ' ', ''))) as context""",
    )
    near = materialize(near)
    entities = near.groupBy("entity").agg(F.countDistinct("id").alias("held"), F.countDistinct("context").alias("contexts")).where(F.col("contexts") >= support)
    # The words cut by the context's edges are no whole words.
    joint = (
        near.join(entities, "entity")
        .select("entity", "held", "context")
        .distinct()
        .select("entity", "held", F.explode(F.expr(r"array_distinct(regexp_extract_all(context, r'(?<=[^\p{L}])\p{L}++(?=[^\p{L}])', 0))")).alias("term"))
        .groupBy("entity", "held", "term")
        .agg(F.count("*").alias("together"))
        .where(F.col("together") >= support)
    )
    joint = materialize(joint)
    words = found.select("id", F.explode(F.expr(r"array_distinct(split(lower(text), r'[^\p{L}]+'))")).alias("term"))
    corpus = found.count()
    # With n(t,e) at most n(e), a common word cannot reach the threshold; it is
    # left out before its documents are listed.  An id stands in up to
    # ``copies`` rows, so a word is in at least rows / copies documents.
    known = F.col("id").isNotNull()
    copies = found.where(known).groupBy("id").count().agg(F.max("count")).first()[0] or 1
    rows = may_hold(words.where(known), sieve(joint, "term"), "term").groupBy("term").agg(F.count("*").alias("rows"))
    most = F.log(F.lit(corpus * copies) / F.col("rows"))
    joint = materialize(joint.join(rows, "term").where(most >= generalise * F.log(F.lit(corpus) / F.col("held")) - 1e-9).drop("rows"))
    holders = materialize(may_hold(words, sieve(joint, "term"), "term").join(joint.select("term").distinct(), "term").distinct())
    counts = holders.groupBy("term").agg(F.count("*").alias("spread"))
    # Joined by document first: a common word stands near many entities, but a
    # document holds few of them.
    together = holders.join(near.select("id", "entity").distinct(), "id").join(joint.select("term", "entity", "held"), ["term", "entity"]).groupBy("term", "entity", "held").agg(F.count("*").alias("both"))
    share = F.log(F.lit(corpus) * F.col("both") / (F.col("spread") * F.col("held"))) / F.log(F.lit(corpus) / F.col("held"))
    strong = (
        together.join(counts, "term")
        .where(F.col("held") < corpus)
        .groupBy("term")
        .agg(F.max(share).alias("disclosure"))
        .where(F.col("disclosure") >= generalise)
        .select("term", F.when(F.col("disclosure") >= remove, "removed").otherwise("generalised").alias("action"))
    )
    return holders.join(strong, "term").select("id", "term", "action")


def find_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """One row per input row: the id, ``text``, the ``base`` spans and all
    ``spans``, which add the revealing words (kinds generalised and removed)
    outside the base spans.  Null texts are empty; rows with a null id keep
    their base spans only; rows that repeat an id share their words.  Columns
    in ``carry`` come along.
    """
    found = find_entities(docs, id_col, text_col, carry)
    terms = revealing_terms(found).groupBy("id").agg(*(F.array_join(F.array_sort(F.collect_set(F.when(F.col("action") == a, F.col("term")))), "|").alias(a) for a in ("generalised", "removed")))
    terms = materialize(terms)
    words = sieve(terms)
    plain = may_hold(found, words, hold=False).withColumns({"generalised": F.lit(None).cast("string"), "removed": F.lit(None).cast("string")})
    rows = plain.unionByName(may_hold(found, words).join(terms, "id", "left"))
    for k, action in enumerate(("generalised", "removed"), len(KINDS)):
        pattern = rf"concat(r'(?iu)(?<!\p{{L}})(?:', {action}, r')(?!\p{{L}})')"
        rows = rows.withColumn(action, F.expr(f"if(coalesce({action}, '') = '', cast(array() as {SPAN}), filter({spans_of(pattern, action, k)}, x -> not exists(base, b -> b.start < x.end and x.start < b.end)))"))
    return rows.select(F.col("id").alias(id_col), "text", "base", F.array_sort(F.concat("base", "generalised", "removed")).alias("spans"), *["carried.*"] * bool(carry))


def joined(spans: str) -> str:
    """SQL for ``kind:start:end`` of all spans, comma-joined."""
    return f"array_join(transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')"


#: SQL for the text with each span replaced: personal data by its kind in
#: square brackets, a generalised word by [term], a removed word by nothing.
SANITISED = """aggregate(
    spans,
    named_struct('at', 0L, 'out', ''),
    (a, x) -> if(x.start < a.at,
        named_struct('at', greatest(a.at, x.end), 'out', a.out),
        named_struct('at', x.end, 'out', concat(a.out, substring(text, cast(a.at + 1 as int), cast(x.start - a.at as int)),
            case x.kind when 'removed' then '' when 'generalised' then '[term]' else concat('[', x.kind, ']') end))),
    a -> concat(a.out, substring(text, cast(a.at + 1 as int))))"""


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Every row with its id, its text without personal data and revealing
    words, and its columns in ``carry``."""
    return find_private(docs, id_col, text_col, carry).select(id_col, F.expr(SANITISED).alias(text_col), *carry)
