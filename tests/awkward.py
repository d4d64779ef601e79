"""Small input tables covering edge cases. All products, reviews and malformed records are synthetic."""

import hashlib
import json
from datetime import datetime, timedelta

NAN = float("nan")


def make_timestamp(minutes: int) -> datetime:
    return datetime(2025, 3, 1) + timedelta(minutes=minutes)


def page_path(category: str, query: str, page_no: int, sort: str = "popular") -> str:
    return f"{category}/{hashlib.sha1(f'{query}|{sort}'.encode()).hexdigest()[:10]}/page_{page_no:03d}.json"


def make_products(*ids: int | None) -> list[dict]:
    return [
        {
            "id": i,
            "name": f"Кружка {i}",
            "brand": "Acme",
            "priceU": 900 + (i or 0),
            "rating": 4,
            "feedbacks": 3,
        }
        for i in ids
    ]


def make_page_body(*ids: int | None) -> str:
    return json.dumps(make_products(*ids), ensure_ascii=False)


def make_response_body(*ids: int | None) -> str:
    return json.dumps({"data": {"products": make_products(*ids)}})


SPECIAL_CHARS_CATEGORY = "_лампы: 100%20 a+b=c"

SEARCH_PLAN = [
    (5, "mugs", "кружка", "popular"),
    (7, SPECIAL_CHARS_CATEGORY, "лампа", "popular"),
    (9, "mugs", "чашка", "popular"),
    (12, "mugs", "кружка", "popular"),
    (20, "unsaved", "кружка", "popular"),
    (2, "cables", "кабель", "popular"),
    (31, "cables", "шнур", "popular"),
    (40, "endless", "зонт", "popular"),
]

EDGE_CASE_PRODUCTS = [
    {
        "id": 301,
        "sizes": [{"price": {"total": 0, "product": 38600}}, {"price": {"total": 1}}],
        "reviewRating": 0,
        "rating": 5,
    },
    {
        "id": 302,
        "sizes": [{}, {"price": None}, {"price": {"basic": 150}}],
        "rating": 5,
        "feedbacks": 1,
        "extra": {"id": 9},
    },
    {
        "id": 303,
        "salePriceU": 0,
        "priceU": 500,
        "colors": [{"name": "red"}, {"name": ""}, {}, {"name": "red"}],
    },
    {"id": 0, "sizes": [], "colors": None},
    {},
]

_PAGE_BODIES = {
    **{
        page_path("mugs", "кружка", page_no): make_page_body(*ids)
        for page_no, ids in enumerate(
            [
                (1, 2, 3, 4, 5, 1),
                (1,),
                (2, 0),
                (6, 7),
                (None,),
                (7,),
                (6,),
                (8, 9, 10, 11),
            ],
            1,
        )
    },
    page_path("mugs", "чашка", 1): make_page_body(1, 8),
    page_path("mugs", "чашка", 2): " [ ] ",
    page_path("mugs", "чашка", 3): '[{"id": 99',
    page_path(SPECIAL_CHARS_CATEGORY, "лампа", 1): json.dumps(
        EDGE_CASE_PRODUCTS + make_products(1), indent=2
    ),
    page_path(SPECIAL_CHARS_CATEGORY, "лампа", 2): "",
    page_path("cables", "кабель", 1): make_page_body(21, 22),
    page_path("cables", "кабель", 2): "null",
    page_path("cables", "кабель", 3): "[]",
    page_path("cables", "шнур", 1): make_page_body(22, 23),
    page_path("orphans", "старый", 1): '{"id": 5}',
    page_path("orphans", "старый", 2): make_page_body(5) + " trailing",
    **{
        page_path("endless", "зонт", page_no): make_page_body(1000 + page_no)
        for page_no in range(1, 43)
    },
}
SEARCH_PAGES = [
    (path, make_timestamp(-index // 2), body)
    for index, (path, body) in enumerate(_PAGE_BODIES.items())
]

SEARCH_RESPONSES = [
    (
        1,
        "кабель",
        "popular",
        2,
        1,
        "v5",
        503,
        make_timestamp(1),
        make_response_body(70),
    ),
    (
        2,
        "кабель",
        "popular",
        2,
        2,
        "v4",
        200,
        make_timestamp(2),
        make_response_body(71),
    ),
    (
        3,
        "кабель",
        "popular",
        2,
        2,
        "v5",
        200,
        make_timestamp(9),
        make_response_body(72, None, 0, 72),
    ),
    (
        3,
        "кабель",
        "popular",
        2,
        2,
        "v5",
        200,
        make_timestamp(9),
        make_response_body(72, None, 0, 72),
    ),
    (
        4,
        "кабель",
        "popular",
        2,
        3,
        "v5",
        200,
        make_timestamp(0),
        make_response_body(73),
    ),
    (
        5,
        "кружка",
        "popular",
        1,
        1,
        "v4",
        200,
        make_timestamp(3),
        make_response_body(74),
    ),
    (6, "лампа", "popular", 2, 1, "v5", None, make_timestamp(4), None),
    (7, "лампа", "popular", 2, 1, "v4", 200, make_timestamp(4), "<html>busy</html>"),
    (8, "лампа", "popular", 2, 2, "v5", 200, make_timestamp(5), make_response_body()),
    (
        9,
        "лампа",
        "popular",
        2,
        2,
        "v4",
        200,
        make_timestamp(5),
        make_response_body(75)[:-1],
    ),
    (
        10,
        "лампа",
        "popular",
        2,
        3,
        "v5",
        200,
        make_timestamp(6),
        '{"data": {"products": {"id": 1}}}',
    ),
    (
        11,
        "лампа",
        "popular",
        2,
        3,
        "v4",
        200,
        make_timestamp(6),
        f"[{make_response_body(76)}]",
    ),
    (
        12,
        "чашка",
        "popular",
        2,
        1,
        "v5",
        200,
        make_timestamp(7),
        make_response_body(77),
    ),
    (
        13,
        "нет в плане",
        "cheapest",
        999,
        1,
        "v5",
        200,
        make_timestamp(8),
        make_response_body(78),
    ),
]

_RAW_MARK_VALUES = [
    "5",
    "4.7",
    '" 4 "',
    '"+4"',
    '"03"',
    '"4.7"',
    "true",
    "false",
    "9",
    "0.9",
    "-1",
    "null",
    "[2]",
    '{"value": 2}',
    "1e0",
]
_RAW_LINES = [
    *[
        f'{{"nmId":1,"productValuation":{score},"text":"дужка сломалась {index}"}}'
        for index, score in enumerate(_RAW_MARK_VALUES)
    ],
    '{"nmId":2,"productValuation":9,"valuation":"x","mark":3,"rating":1,"text":"\\u00a0 цена\\n","color":""}',
    '{"variant":{"nmId":1,"mark":1},"nmId" : 3,"rating":2,"text":"мало, не подошло","answer":null}',
    '{"nmId":3,"variant":{"nmId":777},"rating":1,"text":"😀"}',
    *['{"nmId":2,"mark":1,"text":"брак"}'] * 3,
    '{"variant":{"nmId":1},"mark":5,"text":"only nested"}',
    '{"nmId":"1","mark":5,"text":"quoted id"}',
    '{"nmid":1,"mark":5,"text":"wrong case"}',
    '{"nmId":1.0,"mark":5,"text":"fractional id"}',
    '{"nmId":99999999999999999999,"mark":5,"text":"huge id"}',
    '{"nmId":0,"mark":5,"text":"id 0"}',
    '{"nmId":404,"mark":5,"text":"not listed"}',
    '{"nmId":1,"mark":5,"text":" \\u2003 "}',
    '{"nmId":1,"mark":5}',
    '{"nmId":1,"mark":5,"text":"cut o',
    '{"nmId":1,"mark":5,"text":"two"}{"nmId":2}',
    '[{"nmId":1,"mark":5,"text":"in an array"}]',
    "null",
    "",
]
_FILE_NAMES = ["a/one.zst", "_b c/.two+2%41:.json.zst", "a/deep/три.zst"]
FEEDBACK_LINES = [
    (7 * index, _FILE_NAMES[index % 3], line) for index, line in enumerate(_RAW_LINES)
]


def _make_listing(
    seq, nm_id, brand, category, price, rating, n_reviews=3, name="Кружка 😀"
):
    return (
        seq,
        nm_id,
        name,
        brand,
        category,
        None,
        price,
        rating,
        n_reviews,
        nm_id % 4,
        "",
        0,
        None,
    )


LISTINGS = [
    _make_listing(1, 1, " Acme ", "mugs", 50.0, 5.0),
    _make_listing(90, 1, "Other", "lamps", 70.0, 1.0),
    _make_listing(3, 2, "acme", "mugs", 10000.0, 4.5, name=None),
    _make_listing(4, 3, None, "mugs", 49.99, 1.0, 600_000),
    _make_listing(5, 4, "\t ", "lamps", 0.0, 4.0),
    _make_listing(6, 4, "Valid only later", "mugs", 10.0, 4.0),
    _make_listing(7, 5, "Acme", "lamps", None, 4.0),
    _make_listing(8, 6, "Acme", "lamps", 10.0, 0.0),
    _make_listing(9, 10, "Acme", "lamps", 10.0, 4.0, 0),
    _make_listing(10, 7, "Only in val", "single", 999_999.0, 4.9, name=""),
    _make_listing(11, 8, "Acme", "mugs", 120.5, 4.8),
    _make_listing(12, 9, "😀", "mugs", 120.5, 4.7),
    _make_listing(13, 11, "😀", "mugs", 130.0, 4.8),
    _make_listing(14, 12, "￮", "mugs", 140.0, 4.8),
    _make_listing(15, 13, "Acme", "lamps", 900_000.0, 4.1, 400_000),
]

_REVIEWS = [
    (1, 1, "Дужка СЛОМАЛАСЬ!!! 😀"),
    (1, 1, "Дужка СЛОМАЛАСЬ!!! 😀"),
    (1, 1, "дужка сломалась!!! 😀"),
    (1, 5, "Дужка СЛОМАЛАСЬ!!! 😀"),
    (2, 2, 'цена, "размер"\r\nи \\ ещё\rстрока\n#конец\\'),
    (2, 5, "доставка доставка"),
    (3, 2, "просто плохо"),
    (3, 4, "курьер-молодец"),
    (7, 5, "ВСЁ   Отлично!!! курьер5"),
    (8, 1, "😀😀"),
    (9, 1, "https://example.test/брак"),
    (11, 2, "см.www.example.test/x тут, что?!?! мне подошло"),
    (13, 1, "... 2024 Café №5 й K İ"),
    (404, 1, "сломаться ломать брак"),
    *[
        (
            12,
            1 + index % 2,
            f"хлипкий пластик очень {'тонкий тонкий' if index % 2 else 'кривой'} {index}",
        )
        for index in range(12)
    ],
]
REVIEWS = [
    (
        100 - 3 * index,
        nm_id,
        "lamps" if nm_id > 12 else "mugs",
        mark,
        None if index % 2 else "",
        text,
        f"ответ {index}" if index % 3 else None,
    )
    for index, (nm_id, mark, text) in enumerate(_REVIEWS)
]

LEXICON = [
    ("defect", "word", "сломался"),
    ("defect", "word", "брак"),
    ("defect", "word", "брак"),
    ("quality", "word", "брак"),
    ("quality", "word", "it's два"),
    ("size", "word", "размер"),
    ("size", "phrase", "не подош"),
    ("delivery", "word", "курьер"),
    ("price", "word", "цена"),
    ("price", "phrase", "?!?"),
    ("general", "stop", "очень"),
    ("topics", "stop", "кривой"),
    ("defect", "title", "Брак"),
    ("defect", "title", "Дефект"),
    ("size", "title", ""),
    ("mugs", "title", ' Кружки, "чашки" '),
]
LEMMAS = [
    ("сломался", "сломаться"),
    ("сломалась", "сломаться"),
    ("сломаться", "ломать"),
    ("цена", "цена"),
]

RUNS = [
    (
        "a",
        "e1",
        "rating",
        "mlp_small",
        make_timestamp(0),
        [("lr", "0.001"), ("seed", None)],
    ),
    ("b", "e1", "rating", "mlp_small", make_timestamp(5), []),
    ("c", "e1", "rating", "mlp_small", make_timestamp(5), [("lr", None)]),
    ("d", "e1", "rating", "mlp_deep", make_timestamp(1), []),
    ("e", "e1", "rating", "Mlp", make_timestamp(1), []),
    ("f", "e1", "rating", None, make_timestamp(2), []),
    ("g", "e1", "rating", None, make_timestamp(1), []),
    ("h", "e1", "mark", "_cnn", make_timestamp(3), []),
    ("i", "e1", "rating", "final_test", make_timestamp(8), []),
    ("j", "e1", "rating", "final_test", make_timestamp(7), []),
    ("k", "e2", "mark", "final_test", make_timestamp(7), []),
    ("l", "e2", "mark", "dataset", make_timestamp(0), []),
    ("m", "e2", "mark", "bilstm", make_timestamp(1), []),
]

_SUMMARY_METRICS = {
    "a": {"best_val_rmse": 0.01},
    "b": {"best_val_rmse": NAN, "val_rmse": 0.15625, "val_mae": 0.09375},
    "e": {"best_val_rmse": 0.15625},
    "i": {
        "test_rmse": 0.2,
        "test_mae": NAN,
        "test_rmse_baseline": 0.2,
        "test_rmse_mean": NAN,
        "test_macro_f1_cnn": 0.9,
    },
    "j": {"test_rmse": 0.1},
    "k": {"test_macro_f1_cnn": 0.4, "test_macro_f1_bert": 0.5},
    "unknown": {"val_rmse": 0.0},
}
RUN_METRICS = [
    *[
        (run_id, metric, 0, value, make_timestamp(9))
        for run_id, metrics in _SUMMARY_METRICS.items()
        for metric, value in metrics.items()
    ],
    *[
        ("d", "val_rmse", step, 0.5 if step > 1 else 0.6, make_timestamp(step))
        for step in range(1, 15)
    ],
    *[
        ("h", "val_macro_f1", step, value, make_timestamp(0))
        for step, value in [
            (1, NAN),
            (3, 0.3),
            (4, 0.3),
            (9, 0.2),
            (70_000, NAN),
            (140_000, 0.9),
        ]
    ],
    ("h", "val_macro_f1", 3, 0.3, make_timestamp(0)),
    ("h", "val_macro_f1", 4, 0.8, make_timestamp(-1)),
    ("h", "val_rmse", 1, 0.8, make_timestamp(0)),
    ("m", "val_macro_f1", 1, 0.7, make_timestamp(0)),
    ("m", "val_macro_f1", 1, NAN, make_timestamp(0)),
]

TRAINER_LOG = [
    ("a", 1, 0.5, 2.0, None, None, None),
    ("a", 2, 1.5, 1.5, 1.4, 0.5, None),
    ("a", 3, 2.5, 1.2, None, None, 0.6),
    ("a", 4, None, 9.0, 9.0, 0.99, 9.0),
    ("a", 5, 3.0, None, None, 0.5, None),
    ("a", 6, 4.2, None, None, NAN, None),
    ("a", 7, NAN, 9.0, None, None, None),
    ("a", 8, float("inf"), 9.0, None, None, None),
    ("b", 1, 1.0, None, None, None, None),
]

TABLES = {
    "search_plan": SEARCH_PLAN,
    "search_pages": SEARCH_PAGES,
    "search_responses": SEARCH_RESPONSES,
    "feedback_lines": FEEDBACK_LINES,
    "listings": LISTINGS,
    "reviews": REVIEWS,
    "lexicon": LEXICON,
    "lemmas": LEMMAS,
    "runs": RUNS,
    "run_metrics": RUN_METRICS,
    "trainer_log": TRAINER_LOG,
}
