"""Default tokenizer settings for the jobs and the pipeline."""

import os

TOKENIZER_FILENAME = "word_bpe_49k.json"
# Token id appended to every document in a packed sequence.
EOS_TOKEN_ID = 1


def default_tokenizer_path() -> str:
    """Return the default tokenizer's path, in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)
