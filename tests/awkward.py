"""Small raw test tables covering edge cases. All data, including malformed text, is synthetic."""

import json
from datetime import datetime, timedelta

EDGE_CASE_STRINGS = [
    "plain",
    "",
    None,
    " padded ",
    "007",
    'a,"b";c',
    "back\\slash\\",
    "two\nlines\n\nmore",
    "cr\rand\r\ncrlf",
    "NULL",
    "\\N",
    "#hash",
    "tab\t",
    "店é🌿",
]


def report(store_code, counter_id, date, hour, count, received_at="2024-02-10 00:00"):
    return (
        date,
        "Mon",
        hour,
        count,
        store_code,
        counter_id,
        datetime.fromisoformat(received_at),
    )


def _make_visit_counts():
    start_date = datetime(2024, 2, 14)
    baseline_reports = [
        report(
            "A",
            counter_id,
            f"{day:%Y-%m-%d}",
            hour,
            10 + index % 3,
            f"{day:%Y-%m-%d} 23:00",
        )
        for index, day in enumerate(
            start_date + timedelta(offset) for offset in range(16) if offset != 9
        )
        for counter_id in (1, 2)
        for hour in ("09", "10")
    ]
    invalid_dates = [
        None,
        "",
        "2024-02-30",
        "2024-3-2",
        "2024/02/13",
        "2024-02-14\n",
        "0000-01-01",
    ]
    return [
        *baseline_reports,
        *baseline_reports[:3],
        report("A", 1, "2024-02-15", "09", 4294967295, "2024-02-27 08:00"),
        report("A", 1, "2024-02-16", "09", -1, "2024-02-28 08:00"),
        report("B", 3, "2024-02-14", "09", 5, "2024-02-19 00:00"),
        report("B", 3, "2024-02-14", "09", 7, "2024-02-19 00:00"),
        report("B", 3, "2024-02-14", "09", 9, "2024-02-18 23:59:59.999999"),
        report("C", 3, "2024-03-09", "01", 0, "2024-03-10 02:00:01.500001"),
        report("C", 3, "2024-03-09", "02", 0, "2024-03-10 03:00:00.999999"),
        report("D", 4, "2024-03-10", "02", 3, "2024-03-10 02:30:00.25"),
        report("loop1", 5, "1970-01-01", "00", 8),
        *(report("A", 1, date, "09", 1) for date in invalid_dates),
        *(
            report("A", 1, "2024-02-14", hour, 1)
            for hour in (None, "", "7", "24", "12:00", "09 ")
        ),
        *(report(code, 6, "2024-02-14", "07", 2) for code in EDGE_CASE_STRINGS),
        report("only-null", 7, "2024-02-14", "07", None),
        (None, None, None, None, None, 8, start_date),
    ]


def _make_store_master():
    store_parent_pairs = [
        ("A", "gone"),
        ("A", None),
        ("B", "A"),
        ("C", "B"),
        ("self", "self"),
        ("loop1", "loop2"),
        ("loop2", "loop3"),
        ("loop3", "loop1"),
        ("tail", "loop2"),
        ("orphan", "unknown"),
        (" +5 ", ""),
        ("9223372036854775808", "A"),
        *((code, "C") for code in EDGE_CASE_STRINGS),
    ]
    areas = ["007", "zone=7", "a/b", " x ", "", None]
    store_types = ["mall", None]
    opening_dates = [
        "2020-02-29",
        " 2001-01-01 ",
        "2021-02-29",
        "2001/01/01",
        "unknown",
        None,
    ]
    floor_areas = ["12.5", " 7 ", "1,200", "１２", "1e3", "5.", "", None]
    return [
        (
            n,
            code,
            EDGE_CASE_STRINGS[n % 14],
            areas[n % 6],
            store_types[n % 2],
            parent,
            opening_dates[n % 6],
            floor_areas[n % 8],
        )
        for n, (code, parent) in enumerate(store_parent_pairs)
    ]


def make_archive_rows(objects, late=()):
    """Build line archive rows for `objects`, in reverse order and with gaps in `line_no`."""
    return [
        (key, 3 * index, line, datetime(2024, 2, 20 if key in late else 10))
        for key, content in objects.items()
        for index, line in enumerate(content.removesuffix("\n").split("\n"))
    ][::-1]


USER_OBJECTS = {
    "user/2024/02/05/users.csv": (
        '\ufeff"id",name,address\r\n007,"Ann, ""A""",a@example.com\r\n\r\n'
        '7,"Bo\n\nb\\",b@example.com\r\n'
        "0,Guest,none@example.com\r\n0,Guest,none@example.com\r\n"
        ",No id,a@example.com\r\n8\r\n,,\r\n"
    ),
    "user/2024/02/05/users.csv.bak": "id,name,address\n99,Neighbour,none@example.com\n",
    "user/2024/02/06/drop": "address,id,name,channel\n A@Example.com ,7,Bob,web,extra\n,0,Other,\n",
    "user/2024/02/06/drop/again": 'id,name,mail\n0,Guest,g@example.com\n8,"",x\n',
    "user/2024/02/30/_late a+b%20:[1].gz": "\nid,name,address\n9,Cy,b@example.com\n10,Di,no-at\n",
    "user/manual/Ａ": "id,name,address\n11,First,no-at\n",
    "user/manual/🌿": "id,name,address\n11,Last,no-at\n",
    "user/header-only": "name,ID\r\n",
    "user/blank": "\n\r\n",
}

STORE_OBJECTS = {
    "stores/1": (
        "store_code,store_name,area,store_type,parent_code,opened_on,floor_m2\r\n"
        "A,,zone=7,,, 2001-01-01 , 7 \r\nB,Old,007,Mall,A,,\r\n,No code,a/b,mall,,,\r\n"
    ),
    "stores/2": 'store_name,store_code,area,parking\n"New\nname",B,50% 東京 ,yes\nFresh,N,007,\n',
    "stores/notes": "store_code,remark\nZ,neither kind\n",
}

VISIT_OBJECTS = {
    "visits/1.csv": (
        "visit_date,week_name,visit_hour,visit_count,store_code\n2024-02-14,月,09, 12 ,A\n"
        "2024-02-14,Mon,09,+5,A,\n2024-02-30,Mon,9時,1e3,A\n 2024-02-14 ,Mon,24,-1\n"
        '2024-02-15,,10,9223372036854775808,A\n2024-02-15,,10,"1,204",A\n2024-02-15,,11,007,new\n'
    ),
    "visits/2": "store_code,visit_date,visit_hour,visit_count,temp_c\nA,2024-02-15,10,0,-0.5\n",
    "visits/empty.csv": "visit_date,week_name,visit_hour,visit_count,store_code\r\n",
}


def item(key, **attributes):
    return json.dumps({"Id": {"S": key}, **attributes}, ensure_ascii=False)


_LIST_ATTRIBUTE = {"L": [{"N": "1.50"}, {"M": {}}, "bare", {"SS": ["🌿"]}]}
NESTED_ATTRIBUTE = {"M": {"z/~": _LIST_ATTRIBUTE, "a": {"NULL": True}}}

KV_ITEMS = [
    (
        "k1",
        item(
            "k1",
            Column1={"S": "on"},
            column1={"S": "off"},
            points={"N": "9007199254740993"},
        ),
    ),
    (
        "K1",
        item("K1", Column1={"NULL": True}, points={"S": " 12 "}, active={"S": "TRUE"}),
    ),
    (
        "k1 ",
        item("k1 ", Column2={"N": "007"}, points={"N": "1.5"}, active={"BOOL": False}),
    ),
    (
        "nested",
        item(
            "other id",
            Column3=NESTED_ATTRIBUTE,
            labels={"SS": ["b", "a"]},
            active={"N": "1"},
        ),
    ),
    (
        "names",
        item("names", **{"geo.zone": {"S": "x"}, "last seen": {"S": "2024-02-29"}}),
    ),
    (
        "signs",
        item("signs", **{' a,"b`\n': {"B": "AA=="}, "last seen": {"S": " 2024-02-29"}}),
    ),
    *(
        (f"text {text}", item("t", Column3={"S": text}))
        for text in EDGE_CASE_STRINGS
        if text is not None
    ),
    ("bare", "{}"),
    ("cut", '{"Id":{"S":"cut"}'),
    ("untagged", '{"Id":"untagged"}'),
]

_PUT_ITEMS = [
    item(
        "k1", Column1={"S": "on"}, points={"S": "9007199254740993"}, note={"NULL": True}
    ),
    '{ "Id" : { "S" : "k\\u0031" }, "Column1": {"S": ""} }',
    item("k1", Column1={"S": ""}),
    item("cut", Column3=NESTED_ATTRIBUTE),
    json.dumps({"Column3": NESTED_ATTRIBUTE, "Id": {"S": "cut"}}),
    item("12"),
    item(" "),
    item(""),
    None,
    "[]",
    item("k1") + " trailing",
    "{'Id': {'S': 'k1'}}",
    '{"Id":"k1"}',
    '{"Id":{"S":"k1"},"a":{}}',
    '{"Id":{"S":"k1"},"a":null}',
    '{"id":{"S":"k1"}}',
    '{"Id":{"N":"1"}}',
    '{"Id":{"S":12}}',
]
KV_PUTS = [
    (10 * n - 20, datetime(2024, 3, 30 - n), put) for n, put in enumerate(_PUT_ITEMS)
]

JSON_LINES = [
    '{"id":"7","name":"Bob","address":" A@Example.com "}',
    '{"id":"7","name":"Bob","address":" A@Example.com "}',
    ' {"address":null, "id":42, "Name":"x", "meta":{"name":"y"}} ',
    '{"id":"","name":"\\u5e97\\ud83c\\udf3f\\n","address":[1,true]}',
    "{}",
    '{"id":"1"',
    "{'id':'1'}",
    '{"id":"1"} {"id":"2"}',
    '[{"id":"1"}]',
    "null",
    "",
]

TABLES = {
    "visit_counts": _make_visit_counts(),
    "store_master": _make_store_master(),
    "user_files": make_archive_rows(USER_OBJECTS, late=["user/2024/02/06/drop"]),
    "store_files": make_archive_rows(STORE_OBJECTS),
    "visit_files": make_archive_rows(VISIT_OBJECTS),
    "user_records": [
        *((text, text, text) for text in EDGE_CASE_STRINGS * 2),
        ("7", "Bob", " A@Example.com "),
        ("7", "Robert", None),
        ("8", "", None),
    ],
    "user_json": list(enumerate(JSON_LINES)),
    "kv_items": KV_ITEMS,
    "kv_puts": KV_PUTS[::-1] + KV_PUTS[::3],
}
