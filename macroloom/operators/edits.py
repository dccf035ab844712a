"""Token-level text diffs across a corpus."""

from collections.abc import Iterator, Sequence
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions.sql import case_when, literal
from macroloom.functions.text import escape_html, token_kind, tokens

EQUAL, REMOVE, ADD = "equal", "remove", "add"


def tokenize(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Return one row per token, with a 1-based ``token_no`` and a ``kind``. Concatenating tokens restores the text."""
    tokens_df = df.selectExpr(
        *keys, f"posexplode({tokens(text_col)}) AS (position, token)"
    )
    return tokens_df.selectExpr(
        *keys, "position + 1 AS token_no", "token", f"{token_kind('token')} AS kind"
    )


def with_edit_script(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add ``steps``, the array of (op, token) edits from the old text to the new. Nulls are treated as empty text."""
    script_type = pa.list_(pa.struct([("op", pa.string()), ("token", pa.string())]))

    @F.arrow_udf("array<struct<op: string, token: string>>")
    def diff_tokens(old: pa.Array, new: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(compute_edit_script(*pair))
                for pair in zip(old.to_pylist(), new.to_pylist())
            ],
            script_type,
        )

    old_tokens, new_tokens = (
        F.expr(tokens(f"coalesce({text_col}, '')")) for text_col in (old_col, new_col)
    )
    return df.withColumn("steps", diff_tokens(old_tokens, new_tokens))


def count_edit_steps(steps: str, op: str) -> str:
    """Return SQL that counts the steps of type ``op`` in an edit script."""
    return f"size({steps}) - size(array_remove({steps}.op, {literal(op)}))"


def render_redline(steps: str, op: str, css_class: str) -> str:
    """Return SQL that renders one side of a diff as escaped HTML: equal tokens, plus each ``op`` token in a span."""
    escaped = escape_html("step.token")
    open_tag = literal(f'<span class="{css_class}">')
    token_html = case_when(
        {
            f"step.op = {literal(EQUAL)}": escaped,
            f"step.op = {literal(op)}": f"concat({open_tag}, {escaped}, '</span>')",
        }
    )
    return f"array_join(transform({steps}, step -> {token_html}), '')"


def compute_edit_script(
    old: Sequence[str], new: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield a shortest edit script. Equal tokens always match; otherwise ties favor removals over additions."""
    prefix_len = next(
        (index for index, (a, b) in enumerate(zip(old, new)) if a != b),
        min(len(old), len(new)),
    )
    yield from ((EQUAL, token) for token in old[:prefix_len])
    pending = list(reversed(old[prefix_len:]))
    for token, removable_mask in zip(
        new[prefix_len:], _iter_lcs_bitsets(tuple(pending), new[prefix_len:])
    ):
        while (
            pending
            and pending[-1] != token
            and removable_mask >> (len(pending) - 1) & 1
        ):
            yield REMOVE, pending.pop()
        yield (
            (EQUAL, pending.pop()) if pending and pending[-1] == token else (ADD, token)
        )
    yield from ((REMOVE, token) for token in reversed(pending))


def _iter_lcs_bitsets(reversed_old: Sequence[str], new: Sequence[str]) -> Iterator[int]:
    """For each suffix of ``new``, yield a bitset of the old tokens that can be removed without shortening the LCS.

    Uses the bit-parallel longest common subsequence (LCS) recurrence of Crochemore, Iliopoulos, Pinzon and Reid (2001).
    The recurrence runs backward but the bitsets are consumed forward, so only one checkpoint is stored per block and
    each block is recomputed on demand.
    """
    match_masks = dict.fromkeys(new, 0)
    for position, token in enumerate(reversed_old):
        if token in match_masks:
            match_masks[token] |= 1 << position
    full_mask = (1 << len(reversed_old)) - 1

    def compute_block_bitsets(bits: int, block: Sequence[str]) -> list[int]:
        bitsets = []
        for token in reversed(block):
            matched = bits & match_masks[token]
            bits = ((bits + matched) | (bits - matched)) & full_mask
            bitsets.append(bits)
        return bitsets

    block_size = isqrt(len(new)) + 64
    blocks = [
        new[start : start + block_size] for start in range(0, len(new), block_size)
    ]
    checkpoints = [full_mask]
    for block in reversed(blocks[1:]):
        checkpoints.append(compute_block_bitsets(checkpoints[-1], block)[-1])
    for block in blocks:
        yield from reversed(compute_block_bitsets(checkpoints.pop(), block))
