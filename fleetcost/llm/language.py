"""Language identification by compression.

For each language a dictionary of raw sample text is built. A text belongs to
the language whose dictionary lets Zstandard encode it in the fewest bytes; a
narrow margin between the two best is reported as not confident.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_TEXTS = 600
EXCERPT_CHARS = 300
#: Long texts are encoded in blocks, so that each block draws on the dictionary and not on the text before it.
BLOCK_BYTES = 1 << 14
LEVEL = 3
_LETTER = r"\p{L}"


def learn_dictionaries(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> dict[str, bytes]:
    """A raw-content dictionary per language from about ``SAMPLE_TEXTS`` excerpts of ``EXCERPT_CHARS`` characters.

    Rows without a language or text are left out. Which rows and excerpts are
    taken follows from a hash of the text, so the result is repeatable.
    """
    known = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    counts = known.groupBy("lang").count()
    # A joined share per language keeps the sample bounded however common a language is.
    shares = counts.select("lang", (F.lit(SAMPLE_TEXTS) / F.col("count")).alias("share"))
    place = F.xxhash64("text")
    chosen = known.join(F.broadcast(shares), "lang").filter(F.pmod(place, F.lit(1_000_003)) / 1_000_003 < F.col("share"))
    start = 1 + F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.length("text") - EXCERPT_CHARS + 1)).cast("int")
    excerpts = chosen.select("lang", "share", F.lower(F.substring("text", start, F.lit(EXCERPT_CHARS))).alias("excerpt"))
    rows = excerpts.groupBy("lang", "share").agg(F.concat_ws("\n", F.sort_array(F.collect_set("excerpt"))).alias("sample")).collect()
    # The most common language comes first and so wins ties.
    return {r["lang"]: r["sample"].encode() for r in sorted(rows, key=lambda r: (r["share"], r["lang"]))}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[bytes, ...]) -> list:
    import zstandard

    made = []
    for sample in dictionaries:
        content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False))
    return made


def identify_language(documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The best language of every whole text, a score from 0 to 1, and whether the margin is wide enough to trust.

    ``confident`` is false where the second-best language needs less than
    ``min_margin`` more bytes than the best. A null text, or one without a
    letter, is ``und`` with score 0, as is every text when no language is known.
    """
    names, samples = list(dictionaries), tuple(dictionaries.values())
    schema = f"{id_column} {documents.schema[id_column].dataType.simpleString()}, lang_pred string, score double, confident boolean"

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(samples)
        for batch in batches:
            found, scores, confident = [], [], []
            for text, has_letter in zip(batch.column(1), batch.column(2), strict=True):
                if not (has_letter.as_py() and names):
                    found.append("und")
                    scores.append(0.0)
                    confident.append(False)
                    continue
                data = text.as_py().lower().encode()
                blocks = [data[k : k + BLOCK_BYTES] for k in range(0, len(data), BLOCK_BYTES)]
                sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors], float)
                best = int(sizes.argmin())
                found.append(names[best])
                scores.append(float(1 / np.exp(np.maximum(sizes[best] - sizes, -700)).sum()))
                confident.append(len(names) == 1 or float(np.partition(sizes, 1)[1]) >= sizes[best] * (1 + min_margin))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(confident, pa.bool_())], [id_column, "lang_pred", "score", "confident"])

    has_letter = F.coalesce(F.col(text_column).rlike(_LETTER), F.lit(False))
    return documents.select(id_column, text_column, has_letter.alias("has_letter")).mapInArrow(classify, schema)
