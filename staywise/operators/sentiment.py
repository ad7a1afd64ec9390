"""Rule-based review tone from a word-valence lexicon, as a Spark job.

The scorer follows the heuristics of the published VADER method (Hutto and
Gilbert, ICWSM 2014): lexicon valences per word, a boost for words in capitals
when the text mixes case, degree words before a word, negation within the
three preceding words, the contrastive "but" (half weight before it, one and a
half after), and emphasis from exclamation and question marks. The sum is
normalised to [-1, 1] with ``s / sqrt(s^2 + 15)``.

Everything except the lexicon lookup is computed per review with array
higher-order functions (JVM-side). The lookup is an equi-join of the exploded
words against the lexicon table: the lexicon is a fixed-size table, so the
optimizer broadcasts it, and no row of it passes through the driver. Word
valences are summed back per review with a partial aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scalar constants of the method.
BOOST = 0.293          # degree word increment
CAPS_BOOST = 0.733     # all-capitals word in mixed-case text
NEGATION_SCALAR = -0.74
EXCLAMATION_BOOST = 0.292   # per '!', at most four count
QUESTION_BOOST = 0.18       # per '?', when two or three
MANY_QUESTIONS_BOOST = 0.96  # four or more '?'
NORMALISATION_ALPHA = 15.0
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
DAMPING = (1.0, 0.95, 0.9)  # degree word one, two or three words before

# Degree words that strengthen or weaken the following word, and words that negate it, where no table gives an amount.
BOOSTERS_UP = ("very", "really", "so", "too", "truly", "super", "totally", "extremely", "incredibly", "absolutely")
BOOSTERS_DOWN = ("slightly", "somewhat", "fairly", "barely", "hardly", "almost")
NEGATIONS = ("not", "no", "never", "cannot", "without", "nothing", "nobody", "neither", "nor")


@dataclass(frozen=True)
class ToneTerms:
    """Amount of each degree term and factor of each negation; a term is one word or several with single blanks."""

    degrees: dict[str, float]
    negations: dict[str, float]


DEFAULT_TERMS = ToneTerms(
    dict.fromkeys(BOOSTERS_UP, BOOST) | dict.fromkeys(BOOSTERS_DOWN, -BOOST), dict.fromkeys(NEGATIONS, NEGATION_SCALAR)
)


def tone_terms(rules: DataFrame) -> ToneTerms:
    """The terms of a rule table (``term``, ``role``, ``amount``), and the default ones that it lacks."""
    rows = rules.collect()  # a fixed, short table
    degrees, negations = ({r["term"]: r["amount"] for r in rows if r["role"] == role} for role in ("degree", "negation"))
    return ToneTerms(DEFAULT_TERMS.degrees | degrees, DEFAULT_TERMS.negations | negations)


_PUNCT_EDGES = r"^[\p{Punct}]+|[\p{Punct}]+$"

# Words made of punctuation only that show a face, such as ":)" or ";-(".
_EMOTICON = r"^[:;=]['-]?[()\[\]/|]+$"


def _bare_word(word: Column) -> Column:
    """A word without punctuation around it and with straight apostrophes; emoticons stay whole."""
    return F.when(word.rlike(_EMOTICON), word).otherwise(F.regexp_replace(F.translate(word, "\u2019", "'"), _PUNCT_EDGES, ""))


def _amount(amounts: dict[str, float], word: Column, at: Column) -> Column:
    """Amount of the longest term that ends with this word of ``_low``; null without one."""
    table = F.create_map(*(F.lit(x) for term, amount in amounts.items() for x in (term, float(amount))))
    several = [
        F.when(at >= n - 1, F.try_element_at(table, F.array_join(F.slice("_low", at - (n - 2), F.lit(n)), " ")))
        for n in sorted({len(term.split(" ")) for term in amounts} - {1}, reverse=True)
    ]
    return F.coalesce(*several, F.try_element_at(table, word))


def _prepare_words(reviews: DataFrame, carry, terms: ToneTerms) -> DataFrame:
    """Per review: lower-case words, capitals flags and the amounts of degree terms and negations as arrays.

    Amounts are looked up once per word, at a term's last one, in literal
    maps, so the per-word rule below only indexes arrays.
    """
    words = F.filter(F.split(F.col("comments"), r"\s+"), lambda w: w != F.lit(""))
    stripped = F.filter(F.transform(words, _bare_word),
                        lambda w: w != F.lit(""))
    base = reviews.select(*carry, "_rid", stripped.alias("_stripped"), _mixed_case(F.col("comments")).alias("_mixed"),
                          _emphasis(F.col("comments")).alias("_emph"))
    return base.select(
        *carry, "_rid", "_mixed", "_emph",
        F.transform("_stripped", F.lower).alias("_low"),
        F.transform("_stripped", lambda w: (w == F.upper(w)) & (w != F.lower(w))).alias("_caps"),
    ).select(
        "*",
        F.transform("_low", lambda t, i: _amount(terms.degrees, t, i)).alias("_degree"),
        F.transform("_low", lambda t, i: F.coalesce(_amount(terms.negations, t, i),
                                                    F.when(t.contains("n't"), F.lit(NEGATION_SCALAR)))).alias("_neg"),
        F.array_position("_low", "but").cast("int").alias("_but"),
    )


def _word_rows(prepared: DataFrame, carry) -> DataFrame:
    """One row per word with its degree scalar, negation factor and 'but' weight."""
    rows = prepared.select(*carry, "_rid", "_mixed", "_emph", "_low", "_caps", "_degree", "_neg", "_but",
                           F.posexplode_outer("_low").alias("_i", "token"))

    def before(amounts: str, back: int) -> Column:
        return F.get(F.col(amounts), F.col("_i") - F.lit(back))

    degree = sum(F.coalesce(before("_degree", b), F.lit(0.0)) * F.lit(DAMPING[b - 1]) for b in (1, 2, 3))
    but = F.col("_but")
    but_weight = (
        F.when(F.coalesce(but, F.lit(0)) <= 0, F.lit(1.0))
        .when(F.col("_i") + F.lit(1) < but, F.lit(BUT_BEFORE))
        .when(F.col("_i") + F.lit(1) > but, F.lit(BUT_AFTER))
        .otherwise(F.lit(1.0))
    )
    return rows.select(
        *carry, "_rid", "_mixed", "_emph", "token",
        F.coalesce(F.get(F.col("_caps"), F.col("_i")), F.lit(False)).alias("caps"),
        degree.alias("degree"),
        F.coalesce(*(before("_neg", b) for b in (1, 2, 3)), F.lit(1.0)).alias("negation"),
        but_weight.alias("but_weight"),
    )


def _emphasis(comments: Column) -> Column:
    bangs = F.least(F.length(comments) - F.length(F.regexp_replace(comments, "!", "")), F.lit(4))
    qs = F.length(comments) - F.length(F.regexp_replace(comments, r"\?", ""))
    q_amp = F.when(qs > 3, F.lit(MANY_QUESTIONS_BOOST)).when(qs > 1, qs * F.lit(QUESTION_BOOST)).otherwise(F.lit(0.0))
    return bangs * F.lit(EXCLAMATION_BOOST) + q_amp


def _mixed_case(comments: Column) -> Column:
    """True when the text has both an all-capitals word and a word that is not."""
    words = F.filter(F.split(comments, r"\s+"), lambda w: F.regexp_replace(w, _PUNCT_EDGES, "") != F.lit(""))
    is_caps = F.transform(words, lambda w: (w == F.upper(w)) & (w != F.lower(w)))
    return F.exists(is_caps, lambda c: c) & F.exists(is_caps, lambda c: ~c)


def review_key(*cols: str) -> Column:
    """Stable identifier of a review row (SHA-256 of its JSON form)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def word_valences(reviews: DataFrame, lexicon: DataFrame, key_cols=("city", "listing_id", "date", "comments"),
                  carry=("city", "listing_id"), terms: ToneTerms = DEFAULT_TERMS) -> DataFrame:
    """Tone per review: ``carry`` columns, ``_rid`` and ``tone``."""
    carry = list(carry)
    keyed = reviews.select(*carry, "comments", review_key(*key_cols).alias("_rid"))
    words = _word_rows(_prepare_words(keyed, carry, terms), carry)
    lex = lexicon.select(F.col("token"), F.col("valence").cast("double").alias("_valence"))
    scored = words.join(lex, "token", "left")
    v = F.coalesce(F.col("_valence"), F.lit(0.0))
    sign = F.signum(v)
    v = v + F.when(F.col("caps") & F.col("_mixed"), sign * F.lit(CAPS_BOOST)).otherwise(F.lit(0.0))
    v = v + sign * F.col("degree")
    v = v * F.col("negation")
    v = F.when(F.col("_valence").isNull() | (F.col("_valence") == F.lit(0.0)), F.lit(0.0)).otherwise(
        v * F.col("but_weight")
    )
    summed = scored.groupBy(*carry, "_rid").agg(
        F.sum(v).alias("_s"), F.max("_emph").alias("_emph")
    )
    s = F.coalesce(F.col("_s"), F.lit(0.0))
    s = s + F.signum(s) * F.col("_emph")
    tone = F.round(s / F.sqrt(s * s + F.lit(NORMALISATION_ALPHA)), 4)
    return summed.select(*carry, "_rid", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), tone)).alias("tone"))


def review_tones(reviews: DataFrame, lexicon: DataFrame, terms: ToneTerms = DEFAULT_TERMS) -> DataFrame:
    """Every cleaned review with its tone in [-1, 1]."""
    tones = word_valences(reviews, lexicon, carry=(), terms=terms)
    keyed = reviews.withColumn("_rid", review_key("city", "listing_id", "date", "comments"))
    return keyed.join(tones, "_rid").select("city", "listing_id", "date", "comments", "tone")


def mean_tones(reviews: DataFrame, lexicon: DataFrame, terms: ToneTerms = DEFAULT_TERMS) -> DataFrame:
    """Unweighted mean tone per (city, listing_id) over its cleaned reviews."""
    tones = word_valences(reviews, lexicon, terms=terms)
    return tones.groupBy("city", "listing_id").agg(
        F.avg("tone").alias("mean_tone"), F.count(F.lit(1)).alias("reviews")
    )
