"""Lexicon-and-rule sentiment scoring of comment bodies.

The rules follow the published valence-aware method of Hutto and Gilbert
(ICWSM 2014): a valence lexicon, capitalisation emphasis, booster and dampener
words, negation, a contrast word and punctuation emphasis, combined into
``neg``, ``neu``, ``pos`` and a normalised ``compound`` score.

Plan shape: a comment is scored inside its row, with no shuffle and no Python.
The lexicon and the modifier words are small fixed lists, so they become
hash-set literals; only tokens that the lexicon holds go through the context
rules, which look at the tokens before them by position.  A lexicon of more
than MAX_LITERAL_LEXICON_ROWS tokens is joined instead: the tokens are exploded,
their values summed per row key, and the sums joined back to the comments.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.settings import spread_input
from tidemark.functions.text import (
    TOKEN_EDGES,
    ascii_lower,
    char_count,
    trim_ascii_punct,
    whitespace_tokens,
)

# Constants of the scoring method (Hutto and Gilbert, 2014).
CAPS_BOOST = Decimal("0.733")
DISTANCE_FACTORS = (Decimal("1"), Decimal("0.95"), Decimal("0.9"))
CONTRAST_BEFORE = Decimal("0.5")
CONTRAST_AFTER = Decimal("1.5")
EXCLAIM_STEP = Decimal("0.292")
EXCLAIM_MAX = 4
QUESTION_STEP = Decimal("0.18")
QUESTION_MAX_COUNT = 3
QUESTION_LARGE = Decimal("0.96")
NORMALIZATION_ALPHA = 15.0

# Largest lexicon turned into literals in the plan; a bigger one is joined.
MAX_LITERAL_LEXICON_ROWS = 20_000
# Largest lexicon that is broadcast; a bigger one is joined with a shuffle.
MAX_BROADCAST_LEXICON_ROWS = 2_000_000
# Largest modifier list turned into literals in the plan.
MAX_MODIFIER_ROWS = 10_000

ROW_KEY = "_row_key"
_VALENCE = "decimal(4,1)"
_TOKEN_VALUE = "decimal(28,14)"
_SUM = "decimal(30,14)"


@dataclass(frozen=True)
class Modifiers:
    """Modifier words collected from the bounded modifier table."""

    negators: dict = field(default_factory=dict)  # token -> weight
    boosters: dict = field(default_factory=dict)  # token -> signed weight (boosters and dampeners)
    contrast: tuple = ()

    @staticmethod
    def from_table(modifiers: DataFrame) -> "Modifiers":
        rows = modifiers.select("token", "kind", "weight").limit(MAX_MODIFIER_ROWS + 1).collect()
        if len(rows) > MAX_MODIFIER_ROWS:
            raise ValueError(f"modifier table exceeds {MAX_MODIFIER_ROWS} rows")
        negators, boosters, contrast = {}, {}, []
        for r in rows:
            if r.token is None or r.kind is None:
                continue
            token = r.token.lower()
            if r.kind == "negator":
                negators[token] = Decimal(str(r.weight))
            elif r.kind in ("booster", "dampener"):
                boosters[token] = Decimal(str(r.weight))
            elif r.kind == "contrast":
                contrast.append(token)
        return Modifiers(negators, boosters, tuple(sorted(contrast)))


def _weight_of(token: Column, weights: dict, default: Decimal) -> Column:
    """CASE over hash-set literals: the weight of ``token``, else ``default``."""
    by_weight: dict = {}
    for tok, w in weights.items():
        by_weight.setdefault(w, []).append(tok)
    expr = None
    for w, toks in sorted(by_weight.items()):
        cond = token.isin(sorted(toks))
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    if expr is None:
        return F.lit(default)
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def _is_upper(t: Column) -> Column:
    return (F.upper(t) == t) & (F.lower(t) != t)


def _is_cased(t: Column) -> Column:
    return F.lower(t) != F.upper(t)


def _shifted(arr: Column, n: Column, k: int) -> Column:
    """``arr`` moved right by ``k`` places, nulls in front, same length."""
    pad = F.array_repeat(F.lit(None).cast("string"), k)
    return F.slice(F.concat(pad, arr), 1, n)


def punctuated_lexicon_tokens(lexicon: DataFrame, limit: int = MAX_MODIFIER_ROWS) -> list:
    """Lexicon entries with edge punctuation (emoticons); these are not trimmed."""
    punct = lexicon.where(trim_ascii_punct(F.col("token")) != F.col("token")).select("token")
    rows = punct.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} punctuated lexicon tokens")
    return sorted({r.token for r in rows})


def _kept_tokens(body: Column, keep_as_is: list) -> Column:
    """Whitespace tokens, edge punctuation trimmed unless a lexicon emoticon,
    tokens under two characters dropped.

    The trim runs once over the whole body (a token never holds white space,
    so trimming token edges is trimming around white space).  Splitting the
    raw and the trimmed body at single white-space characters keeps the two
    token lists aligned one to one.
    """
    ws = r"(?U)\s"
    raw = F.split(body, ws, -1)
    trimmed = F.split(F.regexp_replace(body, TOKEN_EDGES, ""), ws, -1)
    if keep_as_is:
        keep = list(keep_as_is)
        # Most tokens have nothing to trim; comparing the two forms settles them.
        chosen = F.zip_with(
            raw, trimmed, lambda r, t: F.when((r != t) & (r.isin(keep) | ascii_lower(r).isin(keep)), r).otherwise(t)
        )
    else:
        chosen = trimmed
    return F.filter(chosen, lambda t: F.char_length(t) >= 2)


def _emphasis(body: Column) -> Column:
    """Punctuation emphasis of a body, as an exact decimal."""
    excl = F.least(char_count(body, "!"), F.lit(EXCLAIM_MAX))
    ques = char_count(body, "?")
    ques_part = (
        F.when(ques <= 1, F.lit(Decimal("0")))
        .when(ques <= QUESTION_MAX_COUNT, ques.cast("decimal(10,0)") * F.lit(QUESTION_STEP))
        .otherwise(F.lit(QUESTION_LARGE))
    )
    return (excl.cast("decimal(10,0)") * F.lit(EXCLAIM_STEP) + ques_part).cast("decimal(12,3)")


def _exploded_tokens(df: DataFrame, mods: Modifiers, keep_as_is: list) -> DataFrame:
    """One row per kept token: row key, position, token, its lower form, the
    lower forms of the three tokens before it, and two per-comment facts
    (position of the first contrast word, whether capitals stand out).

    Only array functions without lambdas run per comment here; the per-token
    rules are applied after the explode as ordinary compiled expressions.
    """
    toks = _kept_tokens(F.col("body"), keep_as_is)
    d = df.select(ROW_KEY, toks.alias("_toks")).select(ROW_KEY, "_toks", F.size("_toks").alias("_n"))
    # Tokens never hold a space, so a joined, lower-cased, re-split list
    # stays aligned with the original tokens.
    lowers = F.when(
        F.col("_n") > 0, F.split(ascii_lower(F.array_join("_toks", " ")), " ", -1)
    ).otherwise(F.array().cast("array<string>"))
    d = d.withColumn("_low", lowers)
    if mods.contrast:
        hits = [F.array_position(F.col("_low"), w) for w in mods.contrast]
        nonzero = [F.when(h > 0, h) for h in hits]
        first_contrast = F.coalesce(F.least(*nonzero) if len(nonzero) > 1 else nonzero[0], F.lit(0))
    else:
        first_contrast = F.lit(0)
    # Capitals stand out when some token is all upper case and some cased
    # token is not.
    any_upper = F.exists("_toks", _is_upper)
    any_lower = F.exists("_toks", lambda t: _is_cased(t) & ~_is_upper(t))
    n = F.col("_n")
    zipped = F.arrays_zip(
        F.col("_toks").alias("k"),
        F.col("_low").alias("l"),
        _shifted(F.col("_low"), n, 1).alias("p1"),
        _shifted(F.col("_low"), n, 2).alias("p2"),
        _shifted(F.col("_low"), n, 3).alias("p3"),
    )
    # The outer explode gets no inferred "non-empty" filter; that filter
    # would be pushed to the scan with the whole token expression copied in.
    # Per-comment facts are computed before the explode, so the exploded
    # rows carry two scalars instead of the comment's token arrays.
    per_comment = d.select(
        ROW_KEY,
        first_contrast.cast("int").alias("_fb"),
        (any_upper & any_lower).alias("_cd"),
        zipped.alias("_zipped"),
    )
    return per_comment.select(
        ROW_KEY, "_fb", "_cd", F.posexplode_outer("_zipped").alias("_pos", "e")
    ).where(F.col("_pos").isNotNull())


def _token_multipliers(mods: Modifiers) -> tuple:
    """(booster sum, negation-times-contrast multiplier) of an exploded token."""
    boost = None
    mult = None
    for factor, prev in zip(DISTANCE_FACTORS, ("p1", "p2", "p3")):
        p = F.col(f"e.{prev}")
        b = _weight_of(p, mods.boosters, Decimal("0")) * F.lit(factor)
        boost = b if boost is None else boost + b
        ng = _weight_of(p, mods.negators, Decimal("1"))
        mult = ng if mult is None else mult * ng
    pos = F.col("_pos") + 1
    fb = F.col("_fb")
    contrast = (
        F.when(fb == 0, F.lit(Decimal("1")))
        .when(pos < fb, F.lit(CONTRAST_BEFORE))
        .when(pos > fb, F.lit(CONTRAST_AFTER))
        .otherwise(F.lit(Decimal("1")))
    )
    return boost.cast("decimal(12,6)"), (mult * contrast).cast("decimal(14,8)")


def _hit_value(valence: Column, cap: Column, boost: Column, mult: Column) -> Column:
    """Final value of a lexicon hit after caps, booster and multipliers."""
    v0 = valence.cast(_VALENCE)
    sign0 = F.when(v0 < 0, F.lit(-1)).otherwise(F.lit(1)).cast("decimal(1,0)")
    v1 = v0 + F.when(cap, sign0 * F.lit(CAPS_BOOST)).otherwise(F.lit(Decimal("0")))
    sign1 = F.when(v1 < 0, F.lit(-1)).otherwise(F.lit(1)).cast("decimal(1,0)")
    v2 = v1 + sign1 * boost
    return (v2 * mult).cast(_TOKEN_VALUE)


def _lexicon_valences(lexicon: DataFrame, limit: int) -> dict | None:
    """Valence per token, or None if there are over ``limit`` rows or a token repeats."""
    valence = F.col("valence").cast(_VALENCE).alias("valence")
    rows = lexicon.select("token", valence).dropna().limit(limit + 1).collect()
    valences = {r.token: r.valence for r in rows}
    return valences if len(rows) <= limit and len(valences) == len(rows) else None


def _token_valences(valences: dict) -> Column:
    """The valence of each token in column ``_low``, in tenths; null for tokens that the lexicon lacks.

    Written as SQL: thousands of literals take seconds to hand over one by one.
    """

    def among(tokens: list) -> str:
        quoted = [t.replace("\\", "\\\\").replace("'", "\\'") for t in sorted(tokens)]
        return "t IN (" + ", ".join(f"'{t}'" for t in quoted) + ")"

    by_valence: dict = {}
    for token, valence in valences.items():
        by_valence.setdefault(valence, []).append(token)
    if not by_valence:
        return F.transform("_low", lambda t: F.lit(None).cast("long"))

    def search(values: list) -> str:
        """Halves the valences with each look-up, so some six find the right one."""
        if len(values) == 1:
            return f"{int(values[0] * 10)}L"
        low, high = values[: len(values) // 2], values[len(values) // 2 :]
        return f"IF({among([t for v in low for t in by_valence[v]])}, {search(low)}, {search(high)})"

    # Most tokens are in no list; one look-up settles them.
    return F.expr(f"transform(_low, t -> CASE WHEN {among(list(valences))} THEN {search(sorted(by_valence))} END)")


def _fits_long(valences: dict, mods: Modifiers) -> bool:
    """Whether the strongest word there can be has a value that ``_row_sums`` can hold, with 14 places."""

    def most(weights: dict) -> Decimal:
        return max((abs(w) for w in weights.values()), default=Decimal("0"))

    reach = len(DISTANCE_FACTORS)
    strength = most(valences) + CAPS_BOOST + reach * most(mods.boosters)
    return strength * max(most(mods.negators), 1) ** reach * CONTRAST_AFTER * 10**14 < 2**63


def _row_sums(comments: DataFrame, valences: dict, mods: Modifiers, keep_as_is: list) -> DataFrame:
    """``comments`` with the sums that the scores are made of, worked out inside each row.

    Exact decimals are slow for each word, so they are held as whole numbers of
    their last place: boosts have 6 places, multipliers 8, and values 14.
    """
    d = comments.withColumn("_toks", _kept_tokens(F.col("body"), keep_as_is))
    # Tokens never hold a space, so the lower-cased list stays aligned with them.
    d = d.withColumn("_low", F.split(ascii_lower(F.array_join("_toks", " ")), " ", -1))
    d = d.withColumn("_valences", _token_valences(valences))
    low = F.col("_low")
    modifiers = sorted({*mods.boosters, *mods.negators})

    def weights(boost: Column, mult: Column) -> Column:
        return F.struct(boost.cast("long").alias("boost"), mult.cast("long").alias("mult"))

    def hit(valence: Column, i: Column) -> Column:
        boost, mult, modified = F.lit(Decimal("0")), F.lit(Decimal("1")), F.lit(False)
        for n, factor in enumerate(DISTANCE_FACTORS, 1):
            before = F.get(low, i - n)
            boost = boost + _weight_of(before, mods.boosters, Decimal("0")) * F.lit(factor)
            mult = mult * _weight_of(before, mods.negators, Decimal("1"))
            modified = modified | F.coalesce(before.isin(modifiers), F.lit(False))
        parts = F.struct(
            valence.alias("valence"),
            _is_upper(F.get(F.col("_toks"), i)).alias("upper"),
            F.when(modified, weights(boost.cast("decimal(12,6)") * 10**6, mult.cast("decimal(14,8)") * 10**8))
            .otherwise(weights(F.lit(0), F.lit(10**8)))
            .alias("weights"),
            (i + 1).alias("pos"),
        )
        return F.when(valence.isNotNull(), parts)

    first = F.lit(None).cast("int")
    for word in mods.contrast:
        at = F.array_position(low, word).cast("int")
        first = F.least(first, F.when(at > 0, at))
    capitals = F.exists("_toks", _is_upper) & F.exists("_toks", lambda t: _is_cased(t) & ~_is_upper(t))
    d = d.withColumns(
        {"_hits": F.filter(F.transform("_valences", hit), lambda h: h.isNotNull()), "_first": first, "_capitals": capitals}
    )

    def value(h: Column) -> Column:
        caps = F.when(F.col("_capitals") & h["upper"], int(CAPS_BOOST * 10**6)).otherwise(0)
        # Emphasis and boosts add to a word's strength, whichever its sign.
        strength = F.abs(h["valence"]) * 10**5 + caps + h["weights"]["boost"]
        signed = F.when(h["valence"] < 0, -strength).otherwise(strength)
        tenths = F.when(h["pos"] < F.col("_first"), int(CONTRAST_BEFORE * 10)).when(h["pos"] > F.col("_first"), int(CONTRAST_AFTER * 10))
        mult = h["weights"]["mult"]
        contrasted = mult * tenths
        # Halves are rounded away from zero.
        rounded = F.call_function("div", contrasted + F.when(contrasted < 0, -5).otherwise(5), F.lit(10))
        return signed * F.when(tenths.isNull(), mult).otherwise(rounded)

    d = d.withColumn("_values", F.transform("_hits", value))
    d = d.withColumns({"_up": F.filter("_values", lambda v: v > 0), "_down": F.filter("_values", lambda v: v < 0)})

    def total(values: str) -> Column:
        """Sum as a decimal; upper and lower places are summed apart, as long texts exceed a long."""
        zero = F.lit(0).cast("long")
        upper = F.aggregate(values, zero, lambda acc, v: acc + F.call_function("div", v, F.lit(10**7)))
        lower = F.aggregate(values, zero, lambda acc, v: acc + v % 10**7)
        return (upper.cast("decimal(19,0)") * F.lit(Decimal("1e-7")) + lower.cast("decimal(19,0)") * F.lit(Decimal("1e-14"))).cast(_SUM)

    sums = F.struct(
        total("_up").alias("_gain"),
        total("_down").alias("_loss"),
        F.size("_up").alias("_ups"),
        F.size("_down").alias("_downs"),
        F.when(F.col("_toks").isNotNull(), F.size("_toks")).alias("_ntok"),
        _emphasis(F.col("body")).alias("_emph"),
    )
    # Filters on the scores stop at an explode; pushed further down, they would score every comment again.
    d = d.select(*comments.columns, F.explode_outer(F.array(sums)).alias("_sums")).select(*comments.columns, "_sums.*")
    return d.select(
        *comments.columns,
        (F.col("_gain") + F.col("_loss")).cast(_SUM).alias("_s"),
        (F.col("_gain") + F.col("_ups")).cast(_SUM).alias("_pm"),
        (F.col("_downs") - F.col("_loss")).cast(_SUM).alias("_nm"),
        (F.col("_ups") + F.col("_downs")).alias("_nz"),
        "_ntok",
        "_emph",
    )


def score_comments(
    comments: DataFrame,
    lexicon: DataFrame,
    modifiers: DataFrame,
    max_literal_rows: int = MAX_LITERAL_LEXICON_ROWS,
) -> DataFrame:
    """Append ``neg``, ``neu``, ``pos`` and ``compound`` to every row of ``comments``.

    ``comments`` needs a ``body`` column; rows with a null body score zero.
    Every input row gives exactly one output row, repeats included.  With a
    lexicon of over ``max_literal_rows`` tokens, ``comments`` must be a file scan
    or a materialised table: it is read twice, and rows are matched by position.
    """
    mods = Modifiers.from_table(modifiers)
    keep_as_is = punctuated_lexicon_tokens(lexicon)
    valences = _lexicon_valences(lexicon, max_literal_rows)
    if valences is None or not _fits_long(valences, mods):
        summed = _joined_sums(comments, lexicon, mods, keep_as_is)
    else:
        summed = _row_sums(spread_input(comments), valences, mods, keep_as_is)
    return _finish_scores(summed).drop(ROW_KEY, "_ntok", "_emph", "_s", "_pm", "_nm", "_nz")


def _joined_sums(comments: DataFrame, lexicon: DataFrame, mods: Modifiers, keep_as_is: list) -> DataFrame:
    """The columns of ``_row_sums`` for a lexicon too large for literals."""
    lex = lexicon.select(
        F.col("token").alias("_lex_token"), F.col("valence").cast(_VALENCE).alias("_valence")
    ).where(F.col("_lex_token").isNotNull())
    from tidemark.settings import broadcast_if_small

    lex = broadcast_if_small(lex, MAX_BROADCAST_LEXICON_ROWS)

    # The key is read twice (token sums and the comment rows they join back
    # to), so it is assigned on the input as it is scanned; both reads then
    # give every row the same key.  Only the tokenizing side is spread over
    # the cores: the join back shuffles the comment rows by key anyway.
    keyed = comments.withColumn(ROW_KEY, F.monotonically_increasing_id())
    exploded = _exploded_tokens(spread_input(keyed).select(ROW_KEY, "body"), mods, keep_as_is)
    joined = exploded.join(lex, F.col("e.l") == lex["_lex_token"], "left")
    boost, mult = _token_multipliers(mods)
    value = F.when(
        F.col("_valence").isNotNull(),
        _hit_value(F.col("_valence"), F.col("_cd") & _is_upper(F.col("e.k")), boost, mult),
    )
    values = joined.select(ROW_KEY, value.alias("_v"))
    zero = F.lit(Decimal("0")).cast(_TOKEN_VALUE)
    sums = values.groupBy(ROW_KEY).agg(
        F.sum("_v").alias("_s"),
        F.sum(F.when(F.col("_v") > 0, F.col("_v") + F.lit(Decimal("1"))).otherwise(zero)).alias("_pm"),
        F.sum(F.when(F.col("_v") < 0, F.lit(Decimal("1")) - F.col("_v")).otherwise(zero)).alias("_nm"),
        F.count(F.when(F.col("_v") != 0, True)).alias("_nz"),
        F.count(F.lit(1)).alias("_ntok"),
    )

    base = keyed.withColumn("_emph", _emphasis(F.col("body")))
    return base.join(sums, ROW_KEY, "left")


def _finish_scores(df: DataFrame) -> DataFrame:
    """Turn the per-row sums into the four rounded scores."""
    s = F.coalesce(F.col("_s"), F.lit(Decimal("0")))
    emph = F.coalesce(F.col("_emph"), F.lit(Decimal("0")))
    s_adj = F.when(s > 0, s + emph).when(s < 0, s - emph).otherwise(F.lit(Decimal("0")))
    sd = s_adj.cast("double")
    compound = F.round(sd / F.sqrt(sd * sd + F.lit(NORMALIZATION_ALPHA)), 4)
    pm = F.coalesce(F.col("_pm"), F.lit(Decimal("0")))
    nm = F.coalesce(F.col("_nm"), F.lit(Decimal("0")))
    pm2 = F.when(pm > nm, pm + emph).otherwise(pm)
    nm2 = F.when(nm > pm, nm + emph).otherwise(nm)
    neu_count = (F.coalesce(F.col("_ntok"), F.lit(0)) - F.coalesce(F.col("_nz"), F.lit(0))).cast("decimal(20,0)")
    total = pm2 + nm2 + neu_count

    def share(x: Column) -> Column:
        # Divide as doubles: a decimal quotient is cut to 6 places first, and
        # rounding that again to 3 places could cross a tie.
        return F.when(total > 0, F.round(x.cast("double") / total.cast("double"), 3)).otherwise(F.lit(0.0))

    return (
        df.withColumn("neg", share(nm2))
        .withColumn("neu", share(neu_count))
        .withColumn("pos", share(pm2))
        .withColumn("compound", F.when(F.col("_ntok") > 0, compound).otherwise(F.lit(0.0)))
    )


def lexicon_sum_scores(
    comments: DataFrame,
    lexicon: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_LEXICON_ROWS,
) -> DataFrame:
    """Plain valence sum per comment row, without context rules.

    Tokens: whitespace split, ASCII lower case, edge ASCII punctuation trimmed,
    empty tokens dropped.  Returns ``comment_id, tokens, hits, valence_sum,
    compound``, one row per input row.  Misses are kept by a left join so the
    token count comes out of the same aggregate; no join back is needed.
    """
    from tidemark.settings import broadcast_if_small

    lex = lexicon.select(
        F.col("token").alias("_lex_token"), F.col("valence").cast("decimal(4,1)").alias("_valence")
    ).where(F.col("_lex_token").isNotNull())
    lex = broadcast_if_small(lex, max_broadcast_rows)
    toks = F.filter(
        F.transform(whitespace_tokens(F.col("body")), lambda t: trim_ascii_punct(ascii_lower(t))),
        lambda t: t != F.lit(""),
    )
    keyed = spread_input(comments).select(
        F.monotonically_increasing_id().alias(ROW_KEY), "comment_id", toks.alias("_toks")
    )
    exploded = keyed.select(ROW_KEY, "comment_id", F.explode_outer("_toks").alias("_tok"))
    joined = exploded.join(lex, exploded["_tok"] == lex["_lex_token"], "left")
    agg = joined.groupBy(ROW_KEY, "comment_id").agg(
        F.count("_tok").alias("tokens"),
        F.count("_valence").alias("hits"),
        F.coalesce(F.sum("_valence"), F.lit(Decimal("0"))).cast("decimal(18,1)").alias("valence_sum"),
    )
    s = F.col("valence_sum").cast("double")
    compound = F.round(s / F.sqrt(s * s + F.lit(NORMALIZATION_ALPHA)), 4)
    return agg.select("comment_id", "tokens", "hits", "valence_sum", compound.alias("compound"))
