"""Reference helpers for parsing record pages with the standard library's JSON module."""

import json
import re


def to_compact_json(value):
    return (
        None
        if value is None
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )
