"""Pre-tokenize text with the letter and digit classes pinned to Unicode 16.0.

Each release of the ``regex`` package recognizes more letters. Without pinning, token ids would
change on upgrade and diverge from tiktoken, which is used for model serving. Characters added after
Unicode 16.0 are therefore matched as unassigned code points.
"""

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from stipple.llm.arrays import run_offsets

# Letters and digits added in Unicode 15.1 and 16.0, missing from unicodedata before Python 3.14.
_RECENT_UNICODE_CHARS = re.compile(
    "[\u1c89-\u1c8a\ua7cb-\ua7cd\ua7da-\ua7dc\U000105c0-\U000105f3\U00010d40-\U00010d65"
    "\U00010d6f-\U00010d85\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e"
    "\U00011390-\U000113b5\U000113b7\U000113d1\U000113d3\U000116d0-\U000116e3\U00011bc0-\U00011be0"
    "\U00011bf0-\U00011bf9\U00013460-\U000143fa\U00016100-\U0001611d\U00016130-\U00016139"
    "\U00016d40-\U00016d6c\U00016d70-\U00016d79\U00018cff\U0001ccf0-\U0001ccf9\U0001e5d0-\U0001e5ed"
    "\U0001e5f0-\U0001e5fa\U0002ebf0-\U0002ee5d]"
)
_NONCHARACTER = "\U0010ffff"


@cache
def _post_unicode_16_pattern() -> str:
    """Build a character class of the letters and digits in ``regex`` but not in Unicode 16.0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    alnum_chars = regex.findall(
        r"[\p{L}\p{N}]", code_points.tobytes().decode("utf-32-le", "surrogatepass")
    )
    new_chars = _RECENT_UNICODE_CHARS.sub(
        "", "".join(char for char in alnum_chars if unicodedata.category(char) == "Cn")
    )
    new_chars += _NONCHARACTER
    offsets = run_offsets(
        np.fromiter(map(ord, new_chars), np.int64) - np.arange(len(new_chars))
    ).tolist()
    return f"[{''.join(f'{new_chars[a]}-{new_chars[b - 1]}' for a, b in zip(offsets, offsets[1:]))}]"


def pre_tokenize(texts: pa.Array, pattern: regex.Pattern) -> Iterator[list[str]]:
    """Yield each text's pattern matches. Nulls have none, and invalid UTF-8 decodes to U+FFFD."""
    new_char_pattern = _post_unicode_16_pattern()
    mask_flags = pc.match_substring_regex(texts, new_char_pattern).to_pylist()
    for raw_bytes, needs_mask in zip(
        np.asarray(texts.cast(pa.large_binary()).fill_null(b"")), mask_flags
    ):
        text = raw_bytes.decode(errors="replace")
        if needs_mask or pattern.groups:
            masked = (
                re.sub(new_char_pattern, _NONCHARACTER, text) if needs_mask else text
            )
            yield [
                text[match.start() : match.end()] for match in pattern.finditer(masked)
            ]
        else:
            yield pattern.findall(text, concurrent=False)
