"""Small landing folders written by the tests (all receipt content is made up)."""

import datetime as dt
import os

GOOD = (
    '{"store": "Mercado Aurora", "cnpj": "00000000000001", "store_state_code": "01", '
    '"store_address": "Rua Um, 10", "purchase_date": "09/02/2023 07:05:01", '
    '"access_key": "' + "1" * 44 + '", "purchase": ['
    '{"Código": "101", "Descrição": "TOMATE ITALIANO", "Qtde": "0,755", "Un": "KG", "Vl Unit": "7,98", "Vl Total": "6,02"},'
    '{"Código": "102", "Descrição": "MOLHO DE TOMATE", "Qtde": 2, "Un": "UN", "Vl Unit": "3,49", "Vl Total": "6,98"}]}'
)

FILES = {
    "bronze/2023/02/09/one.json": "﻿" + GOOD,
    "bronze/2023/02/10/array.json": (
        '[{"store": "Loja Central", "purchase_date": "31/02/2023 07:05:01", "access_key": "0002", '
        '"purchase": [{"Codigo": "104", "Descrição": "ESPONJA", "Vl Total": "1.234,56"}]},'
        ' {"store": "Loja Central", "purchase_date": "10/02/2023 18:00:00", "access_key": "' + "2" * 44 + '", "purchase": []},'
        ' {"store": "Loja Sul", "access_key": "' + "3" * 44 + '", "purchase": "not a list", "extra": 1}]'
    ),
    "bronze/2023/02/11/lines.json": '{"store": "A", "access_key": "' + "4" * 44 + '"}\n{"store": "B"}\n',
    "bronze/2023/02/11/truncated.json": '{"store": "Loja", "purchase": [',
    "bronze/2023/02/12/empty.json": "",
    "bronze/2023/02/12/resent copy+1%.json": GOOD + "\n\n",
}

LANDED = {
    "bronze/2023/02/09/one.json": dt.datetime(2023, 2, 9, 8, 0, 0),
    "bronze/2023/02/10/array.json": dt.datetime(2023, 2, 10, 19, 0, 0),
    "bronze/2023/02/11/lines.json": dt.datetime(2023, 2, 11, 9, 0, 0),
    "bronze/2023/02/11/truncated.json": dt.datetime(2023, 2, 11, 10, 0, 0),
    "bronze/2023/02/12/empty.json": dt.datetime(2023, 2, 12, 11, 0, 0),
    "bronze/2023/02/12/resent copy+1%.json": dt.datetime(2023, 2, 12, 12, 0, 0),
}


def write_landing(root):
    for rel, body in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(body)
        ts = LANDED[rel].replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (ts, ts))
    return root
