"""Column-level building blocks: text decoding, tokenizers and strict parsers."""

from streamtally.functions.parse import (
    is_hex_id,
    normalize_hex_id,
    parse_price,
    strict_int32,
    strict_int64,
)
from streamtally.functions.text import (
    TOKENIZERS,
    decode_utf8,
    encode_utf8,
    java_trim,
    lower_tokens,
    nonword_tokens,
    normalized_tokens,
    plain_tokens,
    split_keep_leading,
    split_nonempty,
    strip_newline_tokens,
    tokenizer,
)

__all__ = [
    "TOKENIZERS",
    "decode_utf8",
    "encode_utf8",
    "is_hex_id",
    "java_trim",
    "lower_tokens",
    "nonword_tokens",
    "normalize_hex_id",
    "normalized_tokens",
    "parse_price",
    "plain_tokens",
    "split_keep_leading",
    "split_nonempty",
    "strict_int32",
    "strict_int64",
    "strip_newline_tokens",
    "tokenizer",
]
