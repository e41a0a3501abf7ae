"""Language identification by compression: the language whose sample text compresses a text best."""

from __future__ import annotations

import pyarrow as pa
import regex

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.sampling import bounded_sample
from switchyard.llm.text import arrow_column, text_bytes

UNDETERMINED = "und"
PIECE = 2048
PASSAGE = 500
NOT_LETTERS = regex.compile(r"\P{L}+")


def letters(text: str) -> bytes:
    """The words of a text in lower case, without anything but letters."""
    return NOT_LETTERS.sub(" ", text.lower()).strip().encode()


def language_samples(docs: DataFrame, documents: int = 100, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Sample text of each language: the whole texts of about `documents` documents at most.

    Documents without a text or language are left out.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.col(text).alias("text")
    )
    samples: dict[str, list[str]] = {}
    for language, sample in bounded_sample(labelled, "lang", "text", documents).distinct().collect():
        samples.setdefault(language, []).append(sample)
    return {language: letters(" ".join(sorted(texts))) for language, texts in sorted(samples.items())}


def identify(samples: dict[str, bytes], margin: float = 0.002):
    """A column function: struct of lang, score and accepted for a text.

    Only letters count, in lower case. The text is cut into pieces of 2048 bytes, so that the
    language samples rather than the text's own repetitions decide. Each piece is compressed
    with each language's sample as a raw-content dictionary. As a few words are too little to
    compress alone, what counts is how much a piece adds to a short passage of the language.
    The smallest total wins. The score is the share of the runner-up's size that it saves,
    stretched to 0..1; accepted is false where that share is under `margin`. Texts that are
    null or have no letter, and all texts if there is no sample, are `und` with score 0 and
    not accepted. Ties go to the first language by name.
    """

    def make():
        import zstandard

        languages = []
        for language, sample in samples.items():
            cut = len(sample) - min(PASSAGE, len(sample) // 2)
            parameters = zstandard.ZstdCompressionParameters.from_level(
                5, source_size=PASSAGE + PIECE, dict_size=cut,
                write_content_size=False, write_checksum=False, write_dict_id=False,
            )
            dictionary = zstandard.ZstdCompressionDict(sample[:cut], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            compress = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters).compress
            passage = sample[cut:] + b" "
            languages.append((language, compress, passage, len(compress(passage))))

        def judge(text: bytes) -> tuple[str, float, bool]:
            text = letters(text.decode())
            if not text or not samples:
                return UNDETERMINED, 0.0, False
            pieces = [text[at : at + PIECE] for at in range(0, len(text), PIECE)]
            sizes = sorted(
                (sum(len(compress(passage + piece)) - alone for piece in pieces), language)
                for language, compress, passage, alone in languages
            )
            if len(sizes) == 1:
                return sizes[0][1], 1.0, True
            saved = 1 - max(0, sizes[0][0]) / max(1, sizes[1][0])
            return sizes[0][1], min(1.0, max(0.0, 4 * saved)), saved >= margin

        def run(texts: pa.Array) -> pa.Array:
            found = [judge(text) for text in text_bytes(texts)]
            kinds = (pa.string(), pa.float64(), pa.bool_())
            columns = [pa.array([row[n] for row in found], kind) for n, kind in enumerate(kinds)]
            return pa.StructArray.from_arrays(columns, ["lang", "score", "accepted"])

        return run

    return arrow_column(make, "lang string, score double, accepted boolean")
