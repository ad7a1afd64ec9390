"""Quality rules whose limits follow the texts of each language and source.

Fixed limits fit one kind of text and misjudge others. Here every document is
measured, the measures of each (language, source) are summed up in mergeable
quantile sketches, and a document fails when a measure lies far outside what is
usual for its group. Small groups borrow from the merged sketches of their language
and of all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .blocks import write_shared
from .words import WordNumbers, covered, windows

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\x0b\x0c\r"
_FOLLOWING_BYTES = bytes(range(0x80, 0xC0))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutter_words")
_MEASURED = StructType([StructField(name, LongType()) for name in MEASURES])

#: Measures judged by group, with the least distance from the median that counts as a step.
STEPS = {"symbol_share": 0.03, "stutter_share": 0.03, "dup_line_share": 0.1, "word_length": 0.5}

#: A document fails beyond this many steps; a step is the distance from the median to the quartile.
STEPS_ALLOWED = 6

#: Junk can make up one quartile of a group, but not both while most texts are sound. So a step counts up to
#: this many times the step on the other side; sound texts are rarely more lopsided.
MOST_LOPSIDED = 2

#: A group's limits are its own and its language's, mixed in proportion to its documents and this number; likewise a
#: language's and those of all documents. So a small group borrows most, and no size changes the limits at once.
BORROWED_DOCS = 20


def text_measures(text: bytes, numbers: WordNumbers) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text in UTF-8."""
    words = text.split()
    n_words = len(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = stutter = 0
    if n_words > 1:
        ids = numbers.of(words)
        stutter = int((ids[1:] == ids[:-1]).sum())
        found = windows(ids, REPEAT_WINDOW)
        ordered = np.sort(found)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(again):
            starts = np.flatnonzero(np.isin(found, again))
            repeated = int(covered(starts, REPEAT_WINDOW, n_words).sum())
    return (
        n_words,
        len(text.translate(None, WHITE + _FOLLOWING_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        stutter,
    )


@F.arrow_udf(_MEASURED)
def measures(texts: pa.Array) -> pa.Array:
    """Measures of each text; all 0 for a null one."""
    numbers = WordNumbers()
    rows = [text_measures(text.as_py() or b"", numbers) for text in texts.cast(pa.binary())]
    columns = zip(*rows, strict=True) if rows else [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], list(MEASURES))


def _shares(m: Column) -> dict[str, Column]:
    """The judged measures as ratios; null without words or lines, so that such texts don't shape the limits."""
    return {
        "symbol_share": F.try_divide(m["n_symbols"], m["n_words"]),
        "stutter_share": F.try_divide(m["n_stutter_words"], m["n_words"]),
        "dup_line_share": F.try_divide(m["n_dup_lines"], m["n_lines"]),
        "word_length": F.try_divide(m["word_chars"], m["n_words"]),
    }


def _reach(sketch: Column, name: str) -> tuple[tuple[Column, Column], tuple[Column, Column]]:
    """Lowest and highest value by a sketch's own steps, and by steps that junk in one quartile can't widen."""
    known = F.kll_sketch_get_n_double(sketch) > 0
    low, mid, high = (F.when(known, F.kll_sketch_get_quantile_double(sketch, F.lit(rank))) for rank in (0.25, 0.5, 0.75))
    down, up = mid - low, high - mid

    def reach(down: Column, up: Column) -> tuple[Column, Column]:
        below, above = (STEPS_ALLOWED * F.greatest(step, F.lit(STEPS[name])) for step in (down, up))
        return mid - below, mid + above

    # Few symbols or repetitions are no fault, so only words can be too short.
    firm_down = F.least(down, MOST_LOPSIDED * up) if name == "word_length" else down
    return reach(down, up), reach(firm_down, F.least(up, MOST_LOPSIDED * down))


def group_limits(measured: DataFrame) -> DataFrame:
    """Lowest and highest usual value of each judged measure, by language and source.

    ``measured`` has ``lang``, ``source`` and the judged measures. The result has
    one row per pair that occurs, nulls included.
    """
    # Written, so that merging them by language and overall doesn't measure the texts again.
    sketches = write_shared(
        measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in STEPS))
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in STEPS)]
    by_lang = sketches.groupBy("lang").agg(*merged)
    overall = sketches.agg(*merged)
    own, lang, every = sketches.alias("own"), by_lang.alias("lang_"), overall.alias("every")
    joined = own.join(lang, F.col("own.lang").eqNullSafe(F.col("lang_.lang"))).join(F.broadcast(every))

    def mixed(n: Column, own: Column, usual: Column) -> Column:
        return F.coalesce((n * own + BORROWED_DOCS * usual) / (n + BORROWED_DOCS), own, usual)

    def limits(name: str) -> Column:
        (_, every_firm), (_, lang_firm), (wide, firm) = (_reach(F.col(f"{part}.{name}"), name) for part in ("every", "lang_", "own"))
        bounds = []
        for side, (inner, outer) in enumerate(((F.least, F.greatest), (F.greatest, F.least))):
            usual = mixed(F.col("lang_.n"), lang_firm[side], every_firm[side])
            # Beyond the firm limits a text may still be usual for its language.
            bounds.append(mixed(F.col("own.n"), inner(firm[side], outer(wide[side], usual)), usual))
        return F.struct(bounds[0].alias("low"), bounds[1].alias("high")).alias(f"{name}_limits")

    return joined.select("own.lang", "own.source", *(limits(name) for name in STEPS))


def judge(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Documents with a struct ``quality``: their measures, ``base_failed``, ``failed_rules`` and ``kept``.

    Takes ``text``, ``lang`` and ``source``; every row and other column stays, and
    an earlier ``quality`` column is replaced. A document fails the base rules
    with fewer than ``min_words`` words or when over ``max_repeat_percent`` % of
    them lie in repeated windows, so null and empty texts always do. Otherwise
    ``failed_rules`` names the measures outside the limits of its group. Null
    languages and sources form groups of their own.

    The texts are measured twice, once for the sketches: cheaper than storing or
    shuffling them. Only sketches and limits, one row per group, are joined.
    """
    m = measures.asNondeterministic()(F.col("text"))  # so that Spark measures once, however often the result is used
    usual = docs.select("lang", "source", m.alias("m")).select(
        "lang", "source", *(share.alias(name) for name, share in _shares(F.col("m")).items())
    )
    limits = group_limits(usual).select(
        F.struct("lang", "source").alias("_group"), F.struct(*(f"{name}_limits" for name in STEPS)).alias("_limits")
    )
    measured = docs.withColumn("quality", m)
    joined = measured.join(limits, F.struct("lang", "source").eqNullSafe(F.col("_group")), "left")
    q = F.col("quality")
    base_failed = (q["n_words"] < min_words) | (100 * q["n_repeat_words"] > max_repeat_percent * q["n_words"])
    outside = [
        F.when(~share.between(F.col("_limits")[f"{name}_limits"]["low"], F.col("_limits")[f"{name}_limits"]["high"]), name)
        for name, share in _shares(q).items()
    ]
    failed = F.array_compact(F.array(*outside))
    verdict = F.struct(
        *(q[name].alias(name) for name in MEASURES),
        base_failed.alias("base_failed"),
        failed.alias("failed_rules"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"),
    )
    return joined.withColumn("quality", verdict).drop("_group", "_limits")


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    known = docs.select(F.struct(*docs.columns).alias("_doc"), "text", "lang", "source")
    return judge(known).where(F.col("quality.kept")).select("_doc.*")
