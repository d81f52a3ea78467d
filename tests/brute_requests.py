"""A plain-Python statement of request validation, for checking the Spark job."""

from __future__ import annotations

import json
import math
import re

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER_INPUTS = ("day_of_week", "is_weekend")


def _num(v, whole: bool):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str):
        t = v.strip(" \t\n\r\f\v")
        if not DECIMAL.match(t):
            return None
        x = float(t)
    else:
        return None
    if math.isnan(x) or math.isinf(x):
        return None
    if whole and x != math.floor(x):
        return None
    return x


def validate_body(body, names):
    """(valid, reason, rejected_fields, inputs) for one body."""
    if body is None or body.strip(" \t\n\r\f\v") == "":
        return False, "no_body", [], None
    try:
        obj = json.loads(body)
    except ValueError:
        return False, "malformed", [], None
    if not isinstance(obj, dict):
        return False, "not_object", [], None
    vals = [_num(obj.get(n), n in INTEGER_INPUTS) if n in obj else None for n in names]
    bad = sorted(n for n, v in zip(names, vals) if v is None)
    if bad:
        return False, "invalid_fields", bad, None
    return True, None, [], vals
