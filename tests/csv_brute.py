"""A plain-Python reading of the CSV upload rules, used as an independent check."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal

HEADER = "id_venta,fecha,region,categoria,producto,cantidad,precio_unitario,descuento_pct,vendedor"
NAMES = HEADER.split(",")
TYPED = ["id_venta", "fecha", "cantidad", "precio_unitario", "descuento_pct"]


def prepare(text: str, line: int) -> str:
    if line == 1 and text.startswith("﻿"):
        text = text[1:]
    if text.endswith("\r"):
        text = text[:-1]
    return text


def fields(line: str) -> list[str | None]:
    return [v if v != "" else None for v in next(csv.reader([line]))] if line else [None]


def is_int(v: str) -> bool:
    return re.fullmatch(r"-?[0-9]+", v) is not None and -(2**63) <= int(v) < 2**63


def is_date(v: str) -> bool:
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) is None:
        return False
    try:
        dt.date(int(v[:4]), int(v[5:7]), int(v[8:10]))
        return True
    except ValueError:
        return False


def is_price(v: str) -> bool:
    return re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", v) is not None and abs(Decimal(v)) < Decimal(10) ** 16


CHECK = {"id_venta": is_int, "fecha": is_date, "cantidad": is_int, "precio_unitario": is_price,
         "descuento_pct": is_int}


def reason(values: list[str | None]) -> str | None:
    if len(values) != 9:
        return "field_count"
    for name in TYPED:
        v = values[NAMES.index(name)]
        if v is not None and not CHECK[name](v):
            return f"bad_{name}"
    return None


def uploads(rows) -> dict[int, dict]:
    """rows: (file_id, archivo, cargado_at, linea, texto) tuples."""
    out: dict[int, dict] = {}
    for fid, archivo, cargado, linea, texto in rows:
        u = out.setdefault(fid, {"archivo": archivo, "cargado_at": cargado, "lines": {}})
        u["lines"][linea] = texto
    for fid, u in out.items():
        lines = u["lines"]
        u["header_ok"] = prepare(lines.get(1, ""), 1) == HEADER if 1 in lines else False
        data = {n: prepare(t, n) for n, t in lines.items() if n > 1}
        data = {n: t for n, t in data.items() if t != ""}
        u["data"] = {n: fields(t) for n, t in data.items()}
        u["bad"] = {n: reason(v) for n, v in u["data"].items() if reason(v) is not None}
        u["accepted"] = u["header_ok"] and not u["bad"]
    return out


def typed(values: list[str | None]) -> tuple:
    out = []
    for name, v in zip(NAMES, values):
        if v is None:
            out.append(None)
        elif name in ("id_venta", "cantidad", "descuento_pct"):
            out.append(int(v))
        elif name == "fecha":
            out.append(dt.date.fromisoformat(v))
        elif name == "precio_unitario":
            out.append(Decimal(v).quantize(Decimal("0.01")))
        else:
            out.append(v)
    return tuple(out)
