"""Language identification by compression.

Each language has a dictionary of raw text. A text is compressed with every
dictionary in turn; the language whose dictionary makes it smallest wins. When
the runner-up is nearly as small, the answer is marked as not accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 112 * 1024
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 2000
PIECE_BYTES = 4000
LEVEL = 6
NARROW = 0.02
UNKNOWN = "und"
_RESULT = "struct<lang: string, score: double, accepted: boolean>"
_LETTERS = bytes(b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_ASCII_LETTER = re.compile("[A-Za-z]")


def has_letter(text: str | None) -> bool:
    return bool(text) and (_ASCII_LETTER.search(text) is not None or any(map(str.isalpha, text)))


def _plain(text: str) -> bytes:
    """Lower-case text with every ASCII character but letters as a blank, so that only words count."""
    return text.lower().encode().translate(_LETTERS)


def learn_dictionaries(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", texts: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """Raw text of each language, ``DICTIONARY_BYTES`` at most, out of about ``texts`` documents of it.

    Documents are chosen by a hash of their id; a long one gives a stretch of
    ``SAMPLE_CHARS`` from a place that the hash picks. What reaches the driver
    is bounded by the number of languages.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    shares = {r[0]: min(1.0, texts / r[1]) for r in known.groupBy(lang_col).count().collect()}
    if not shares:
        return {}
    limits = F.create_map(*(F.lit(x) for lang, share in shares.items() for x in (lang, int(share * (1 << 40)))))
    place = F.xxhash64(F.col(id_col).cast("string"), F.lit("language"))
    first = F.pmod(place, F.greatest(F.length(text_col) - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    chosen = known.where(F.pmod(place, F.lit(1 << 40)) < limits[F.col(lang_col)])
    rows = chosen.select(F.col(lang_col), place, F.substring(F.col(text_col), first, F.lit(SAMPLE_CHARS))).collect()
    parts: dict[str, list[bytes]] = {lang: [] for lang in sorted(shares)}
    for lang, _, text in sorted(rows):
        parts[lang].append(_plain(text))
    return {lang: b" ".join(found)[:DICTIONARY_BYTES] for lang, found in parts.items()}


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if len(content) < 8:
        return zstandard.ZstdCompressor(level=LEVEL, **options)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, **options)


def classify(text: str | None, compressors: dict[str, zstandard.ZstdCompressor]) -> dict:
    """The language of one whole text; pieces are compressed alone, so that the dictionary counts to the end."""
    if not compressors or not has_letter(text):
        return {"lang": UNKNOWN, "score": 0.0, "accepted": False}
    content = _plain(text)
    pieces = [content[i : i + PIECE_BYTES] for i in range(0, len(content), PIECE_BYTES)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in compressors.items())
    best = sizes[0][0]
    margin = (sizes[1][0] - best) / best if len(sizes) > 1 else 1.0
    weights = [2.0 ** (-50 * (size - best) / best) for size, _ in sizes]
    return {"lang": sizes[0][1], "score": 1 / sum(weights), "accepted": margin >= NARROW}


def with_language(docs: DataFrame, dictionaries: dict[str, bytes], name: str, text_col: str = "text") -> DataFrame:
    """``docs`` with struct column ``name``: lang, score (0 to 1, by the margin) and accepted.

    A text that is null or has no letter gets ``und``. Equal sizes go to the
    first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {lang: _compressor(content) for lang, content in shared.value.items()}
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])
        for texts in batches:
            yield pa.array([classify(t.as_py(), compressors) for t in texts], kind)

    return docs.withColumn(name, F.arrow_udf(identify, _RESULT).asNondeterministic()(F.col(text_col)))
