"""A retail dataset small enough to verify by hand. All names and email addresses are synthetic."""

from datetime import date

from tillhouse.plans.ingest import Source

LOAD_DATE = date(2024, 1, 15)

SOURCE_FILES = {
    "countries": "\N{ZERO WIDTH NO-BREAK SPACE}CountryID;CountryName\n1;Alpha\n2;Beta\n2;Beta\n3;\n;Nowhere\n",
    "customers": """\
CustomerNo;FirstName;LastName;Email;CountryID
01;Ada;One;c1@example.test;1
02;Bo;Two;;1
02;Bo;Two;c2@example.test;2
03;Cy;Three;;1
04;Di;Four;c4@example.test;3
05;Em;Five;c5@example.test;1
""",
    "products": """\
ProductNo,ProductName
p1,Mug
p1,Mug
p2,"Plate, small"
p3,Lamp
p4,Mug
p5,Rug
p6,Vase
p7,Clock
p8,
""",
    "transactions": """\
TransactionNo,Date,ProductNo,CustomerNo,Quantity,Price
N1,1/5/2019,p1,01,10,10.00
N1,1/5/2019,p2,01,9,10.00
N2,12/9/2019,p3,01,4,20.00
N2,12/9/2019,p4,01,7,10.00
N3,01/20/2020,p5,01,6,10.00
N3,01/20/2020,p6,01,3.7,20.00
N3,01/20/2020,p7,01,1,2.50
N4,1/5/2019,p1,02,2,10.00
N4,1/5/2019,p1,02,2,10.00
N5,not-a-date,p8,02,1,5.00
N6,2/1/2019,p1,03,1,10.00
N7,2/1/2019,p1,04,3,10.00
N8,2/1/2019,p2,1,1,10.00
N9,2/2/2019,p1,01,-1,10.00
N10,2/2/2019,p1,01,1,0
N11,2/2/2019,p1,,1,10.00
N12,2/2/2019,p1,01,abc,10.00
""",
}

EXPECTED_MARTS = {
    "gold_top_products": [
        ("Alpha", "p1", "Mug", 100.0, 10, 1),
        ("Alpha", "p2", "Plate, small", 90.0, 9, 2),
        ("Alpha", "p3", "Lamp", 80.0, 4, 3),
        ("Alpha", "p4", "Mug", 70.0, 7, 4),
        ("Alpha", "p5", "Rug", 60.0, 6, 5),
        ("Alpha", "p6", "Vase", 60.0, 3, 5),
        ("Beta", "p1", "Mug", 40.0, 4, 1),
        ("Beta", "p8", None, 5.0, 1, 2),
        (None, "p1", "Mug", 40.0, 4, 1),
        (None, "p2", "Plate, small", 10.0, 1, 2),
    ],
    "gold_sales_country_year": [
        (2019, "Alpha", 340.0, 30),
        (2019, "Beta", 40.0, 4),
        (2020, "Alpha", 122.5, 10),
        (None, "Beta", 5.0, 1),
    ],
    "gold_monthly_sales": [
        (2019, 1, "Alpha", 190.0, 19),
        (2019, 1, "Beta", 40.0, 4),
        (2019, 12, "Alpha", 150.0, 11),
        (2020, 1, "Alpha", 122.5, 10),
        (None, None, "Beta", 5.0, 1),
    ],
    "gold_customer_lifetime_value": [
        ("01", 3, 40, 462.5),
        ("02", 2, 5, 45.0),
        ("04", 1, 3, 30.0),
        ("03", 1, 1, 10.0),
        ("1", 1, 1, 10.0),
    ],
}


def write_source_files(folder):
    """Write the four source files to a folder."""
    for name, content in SOURCE_FILES.items():
        (folder / f"{name}.csv").write_text(content, encoding="utf-8")
    return [Source(name, f"{folder}/{name}.csv") for name in SOURCE_FILES]
