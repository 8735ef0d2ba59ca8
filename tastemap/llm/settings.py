"""Settings shared by the predefined queries and the corpus pipeline."""

import logging

from pyspark.sql import DataFrame

from tastemap.llm.pseudonyms import derive_key_from_texts

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
WINDOW_WORDS = 13
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048
PIECE_MODEL = "piece_bpe_32k.model"

# Spark redacts the values of config keys that contain "secret".
PSEUDONYM_KEY_SETTING = "spark.tastemap.pseudonyms.secret"


def get_pseudonym_key(documents: DataFrame) -> str:
    """Return the pseudonymization key from the session config. If unset, log a warning and derive it from the texts."""
    key = documents.sparkSession.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s isn't set, so pseudonyms differ by corpus", PSEUDONYM_KEY_SETTING
        )
    return key or derive_key_from_texts(documents)
