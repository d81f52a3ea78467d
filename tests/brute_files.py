"""A plain-Python statement of raw-file handling, for checking the Spark jobs."""

from __future__ import annotations

import re

MISSING = {"", "NA", "N/A", "NaN", "nan", "null", "None", "#N/A"}
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INF = re.compile(r"^[+-]?(inf|infinity)$", re.IGNORECASE)
RATES = ("USD_RUB", "EUR_RUB", "GBP_RUB")
WS = " \t\n\r\f\v"


def charset(content: bytes) -> str:
    if content[:3] == b"\xef\xbb\xbf":
        return "utf-8-sig"
    try:
        content.decode("utf-8")
        return "utf-8"
    except UnicodeDecodeError:
        pass
    high = [b >= 0x80 for b in content]
    n_high = sum(high)
    paired = sum(
        1 for i, h in enumerate(high)
        if h and ((i > 0 and high[i - 1]) or (i + 1 < len(high) and high[i + 1]))
    )
    return "windows-1251" if 2 * paired >= n_high else "iso-8859-1"


def decode(content: bytes) -> tuple[str, str]:
    cs = charset(content)
    if cs == "windows-1251" and b"\x98" in content:
        cs = "iso-8859-1"
    text = content.decode({"utf-8-sig": "utf-8-sig", "utf-8": "utf-8", "windows-1251": "cp1251",
                           "iso-8859-1": "latin-1"}[cs])
    return cs, text


def cells(line: str) -> list[str]:
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if closed and (j == n or line[j] == ";"):
                out.append("".join(buf))
                i = j
            else:
                k = line.find(";", i)
                k = n if k < 0 else k
                out.append(line[i:k])
                i = k
        else:
            k = line.find(";", i)
            k = n if k < 0 else k
            out.append(line[i:k])
            i = k
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append("")
            return out


def lines(text: str) -> list[str]:
    return [l[:-1] if l.endswith("\r") else l for l in text.split("\n") if l not in ("", "\r")]


def missing(v) -> bool:
    return v is None or v.strip(WS) in MISSING


def parse(v):
    t = v.replace(",", ".").strip(WS)
    if DECIMAL.match(t):
        return float(t)
    if INF.match(t):
        return float("-inf") if t.startswith("-") else float("inf")
    return None


def header(cells_: list[str]) -> list[str]:
    return [c if c != "" else f"Unnamed: {i}" for i, c in enumerate(cells_)]


def conform(names: list[str]):
    if all(r in names for r in RATES):
        return "kept", names
    if len(names) < 3:
        return "failed", names
    renamed = list(RATES) + names[3:]
    if len(set(renamed)) < len(renamed):
        return "failed", names
    return "renamed", renamed


def processed(content: bytes):
    """Rows (src_pos, pos, usd, eur, gbp) of one file, or None when it fails."""
    _, text = decode(content)
    ls = lines(text)
    if not ls:
        return None
    head = header(cells(ls[0]))
    rows = [cells(l) for l in ls[1:]]
    if len(head) == 1 and ";" in head[0]:
        head = list(RATES)
        rows = [(r[0].split(";") + [None, None, None])[:3] for r in rows]
    status, names = conform(head)
    if status == "failed":
        return None
    out, pos = [], 0
    for src, r in enumerate(rows):
        vals = [r[i] if i < len(r) else None for i in range(len(names))]
        if any(missing(v) for v in vals):
            continue
        rates = [parse(vals[names.index(n)]) for n in RATES]
        if any(x is None for x in rates):
            continue
        out.append((src, pos, *rates))
        pos += 1
    return out
