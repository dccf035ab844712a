"""Reference token diffs, computed from the full longest common subsequence (LCS) table over all suffix pairs."""

import html
from collections import Counter
from functools import cache
from itertools import takewhile
from string import ascii_letters, digits

import numpy as np

from macroloom.functions.text import WHITESPACE_CODE_POINTS
from tests.brute_force.basics import group_rows, select_columns
from tests.support import cross_check

WHITESPACE_CHARS = set(map(chr, WHITESPACE_CODE_POINTS))
WORD_CHARS = set(ascii_letters + digits + "_'-")
COMMAND_CHARS = set(ascii_letters + "@")


def split_tokens(text):
    tokens, start = [], 0
    while start < len(text):
        first_char = text[start]
        allowed_chars = (
            WHITESPACE_CHARS
            if first_char in WHITESPACE_CHARS
            else (
                WORD_CHARS
                if first_char in WORD_CHARS
                else COMMAND_CHARS if first_char == "\\" else set()
            )
        )
        remaining_chars = (text[index] for index in range(start + 1, len(text)))
        tokens.append(
            first_char + "".join(takewhile(allowed_chars.__contains__, remaining_chars))
        )
        start += len(tokens[-1])
    return tokens


def diff_tokens(old, new):
    old, new = list(reversed(old)), list(reversed(new))
    # lcs_lengths[i][j] is the LCS length of the last i old tokens and the last j new tokens.
    lcs_lengths = [np.zeros(len(new) + 1, dtype=int)]
    for token in old:
        diagonal_lengths = np.append(
            0, lcs_lengths[-1][:-1] + [token == new_token for new_token in new]
        )
        lcs_lengths.append(
            np.maximum.accumulate(np.maximum(lcs_lengths[-1], diagonal_lengths))
        )
    steps = []
    while old or new:
        if old[-1:] == new[-1:]:
            steps.append(("equal", old.pop()))
            new.pop()
        elif (
            old
            and lcs_lengths[len(old) - 1][len(new)] == lcs_lengths[len(old)][len(new)]
        ):
            steps.append(("remove", old.pop()))
        else:
            steps.append(("add", new.pop()))
    return steps


@cache
def _diff_suggestions(data_dir):
    originals = group_rows(
        cross_check(data_dir, "review_inbox_load"), "run_id", "ordinal"
    )
    rows = []
    for row in cross_check(data_dir, "review_queue_build"):
        original = originals[row["run_id"], row["ordinal"]][0]["original_text"] or ""
        rows.append(
            {
                **row,
                "steps": diff_tokens(
                    split_tokens(original), split_tokens(row["replacement_text"])
                ),
            }
        )
    return rows


def suggestion_token_diff(data_dir):
    return [
        {
            **select_columns(row, "run_id", "ordinal"),
            "step_no": step_no,
            "op": op,
            "token": token,
        }
        for row in _diff_suggestions(data_dir)
        for step_no, (op, token) in enumerate(row["steps"], start=1)
    ]


def suggestion_redlines(data_dir):
    def render_html(steps, **templates):
        escaped = (
            (op, html.escape(token).replace("&#x27;", "&#039;")) for op, token in steps
        )
        return "".join(templates.get(op, "").format(token) for op, token in escaped)

    return [
        {
            **select_columns(row, "run_id", "ordinal"),
            "before_html": render_html(
                row["steps"], equal="{}", remove='<span class="diff-removed">{}</span>'
            ),
            "after_html": render_html(
                row["steps"], equal="{}", add='<span class="diff-added">{}</span>'
            ),
        }
        for row in _diff_suggestions(data_dir)
    ]


def edit_volume_report(data_dir):
    known_categories = ("grammar", "style", "content")
    diffs = _diff_suggestions(data_dir)
    categorized = [
        {
            **row,
            "group": (
                row["category"] if row["category"] in known_categories else "other"
            ),
        }
        for row in diffs
    ]
    rows = []
    for (group, status), suggestions in group_rows(
        categorized, "group", "status"
    ).items():
        op_counts = Counter(op for row in suggestions for op, _ in row["steps"])
        rows.append(
            {
                "category_group": group,
                "status": status,
                "suggestions": len(suggestions),
                "runs": len(group_rows(suggestions, "run_id")),
                "unchanged": sum(
                    all(op == "equal" for op, _ in row["steps"]) for row in suggestions
                ),
                "equal_tokens": op_counts["equal"],
                "removed_tokens": op_counts["remove"],
                "added_tokens": op_counts["add"],
            }
        )
    return rows
