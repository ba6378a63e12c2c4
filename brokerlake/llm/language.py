"""Compression-based language identification.

Each language is represented by its most frequent words, used as a raw-content Zstandard dictionary. A text is
compressed with every dictionary, and the language with the smallest output is predicted. If the runner-up is almost
as small, the text is too short, mixed or in an unknown language, and the prediction is rejected.

Text is lowercased and every word occurrence counts. A repeated word would compress well under any dictionary, so words
are split into layers that are compressed separately: layer n holds the n-th occurrence of each word.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlake.llm.workers import ship_package

UNDETERMINED = "und"

_LETTER_PATTERN = regex.compile(r"\p{L}")
_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}]+")
# A long text would mostly match itself rather than the dictionary, so it is compressed in frames of this size.
_FRAME_BYTES = 1024
# Zstandard finds no matches in a frame's last bytes, and stores a frame uncompressed if the gain is small.
# Without padding, short texts would tie across languages.
_FRAME_PADDING = bytes(32)
# Setting a target length disables entropy coding of literals. Entropy coding makes literals from a small alphabet so
# cheap that the correct dictionary can produce the larger output.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 5,
    "hash_log": 17,
    "window_log": 20,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
}
_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language dictionaries, most frequent language first, and the minimum margin to accept a prediction."""

    dictionaries: Mapping[str, bytes]
    min_margin: float = 0.02

    def verdict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of `lang_pred`, `score` and `rejected`, computed from the full `text` alone.

        `score` is the margin: the relative size reduction of the best language over the runner-up, from 0 to 1.
        Ties go to the more frequent language, with score 0. A single-language model is compared against
        compression without a dictionary. A text that is null or has no letters is rejected as `und` with
        score 0, as is every text if the model has no languages.
        """
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double, rejected boolean")
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            classifier = _Classifier(broadcast_model.value)
            for texts in batches:
                yield pa.array(
                    [classifier.verdict(text.as_py()) for text in texts],
                    _PREDICTION_TYPE,
                )

        return classify(text)


def fit_language_model(
    labelled_df: DataFrame,
    *,
    sample_documents: int = 512,
    excerpt_chars: int = 1024,
    dictionary_bytes: int = 1 << 16,
    max_languages: int = 256,
    min_margin: float = LanguageModel.min_margin,
) -> LanguageModel:
    """Build per-language dictionaries from the `text` and `lang` columns, ignoring rows that lack either.

    For each language, the `sample_documents` distinct texts with the lowest hashes each contribute one excerpt of
    up to `excerpt_chars`, so the sample is independent of row order and duplicates. These two limits and
    `max_languages` bound the data collected to the driver, while `dictionary_bytes` bounds the broadcast size.
    Raises `ValueError` if the labels contain more than `max_languages` languages.
    """
    valid_df = labelled_df.select("lang", "text").filter(
        F.col("lang").isNotNull() & (F.col("text") != "")
    )
    hashed_df = valid_df.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    counts = dict(
        hashed_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .head(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    if not counts:
        return LanguageModel({}, min_margin)

    # Downsample to about twice the sample size so the window partition stays small even for the largest language.
    fraction = (
        2
        * sample_documents
        / F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
            F.col("lang")
        ]
    )
    start = F.col("draw") % F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    sample_df = (
        hashed_df.filter(F.col("draw") / 2.0**63 <= fraction)
        .select(
            "lang",
            "draw",
            F.substring("text", start.cast("int") + 1, excerpt_chars).alias("excerpt"),
        )
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt")),
        )
        .filter(F.col("place") <= sample_documents)
    )
    excerpts = dict(sample_df.groupBy("lang").agg(F.collect_list("excerpt")).collect())
    langs_by_count = sorted(excerpts, key=lambda lang: (-counts[lang], lang))
    return LanguageModel(
        {
            lang: _build_dictionary(excerpts[lang], dictionary_bytes)
            for lang in langs_by_count
        },
        min_margin,
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the three fields of `LanguageModel.verdict` as columns, replacing any with the same names."""
    prediction = model.verdict(docs_df.sparkSession, docs_df["text"])
    return docs_df.withColumns(
        {field.name: prediction[field.name] for field in _PREDICTION_TYPE}
    )


def drop_unidentified(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out rows whose text the model rejects. Leaves the schema unchanged and requires no shuffle."""
    return docs_df.filter(
        ~model.verdict(docs_df.sparkSession, docs_df["text"])["rejected"]
    )


def _build_dictionary(excerpts: Sequence[str], max_bytes: int) -> bytes:
    """Join the words found in the most excerpts. Sorting breaks up boilerplate, which would produce long matches."""
    counts = Counter(
        word
        for excerpt in excerpts
        for word in set(_WORD_PATTERN.findall(excerpt.lower()))
    )
    return " ".join(
        sorted(counts, key=lambda word: (counts[word], -len(word), word))
    ).encode()[-max_bytes:]


class _Classifier:
    """Classifies texts using a model's precomputed dictionaries. Built once per task."""

    def __init__(self, model: LanguageModel) -> None:
        self._min_margin = model.min_margin
        self._languages = list(model.dictionaries)
        self._encoders = [
            _build_compressor(model.dictionaries[lang]) for lang in self._languages
        ]
        self._plain = _build_compressor(b"")

    def verdict(self, text: str | None) -> tuple[str, float, bool]:
        if not (self._languages and text and _LETTER_PATTERN.search(text)):
            return UNDETERMINED, 0.0, True
        frames = list(_split_into_frames(text))
        sizes = [_compressed_size(compressor, frames) for compressor in self._encoders]
        best_size, *other_sizes = sorted(sizes)
        runner_up_size = (
            other_sizes[0] if other_sizes else _compressed_size(self._plain, frames)
        )
        margin = max(1 - best_size / runner_up_size, 0.0)
        return (
            self._languages[sizes.index(best_size)],
            margin,
            margin < self._min_margin,
        )


def _split_into_frames(text: str) -> Iterator[tuple[bytes, int]]:
    """Yield the frames of each distinct word layer, paired with the number of identical layers they represent."""
    counts = Counter(text.lower().split())
    words, prev_depth = list(counts), 0
    for depth in sorted(set(counts.values())):
        content = " ".join(["", *words, ""]).encode()
        for offset in range(0, len(content), _FRAME_BYTES):
            yield content[
                offset : offset + _FRAME_BYTES
            ] + _FRAME_PADDING, depth - prev_depth
        words, prev_depth = [word for word in words if counts[word] > depth], depth


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(
    compressor: zstandard.ZstdCompressor, frames: Sequence[tuple[bytes, int]]
) -> int:
    return sum(
        num_layers * len(compressor.compress(frame)) for frame, num_layers in frames
    )
