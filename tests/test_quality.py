import datetime as dt
import unicodedata

from conftest import write_source_dir
from starloom.operators.identity import shared_value_groups
from starloom.plans import quality

D = dt.date(1990, 1, 1)


def test_planted_violations_are_reported(spark):
    # Made-up customers and lines planting one violation of each kind.
    src = write_source_dir(spark, {
        "customers": [
            (1, None, D, "1", "a@x.test", None, None, None, None),        # NULL full_name
            (2, "B", D, "2", "A@x.test", None, None, "r" * 51, None),     # shared email (case), long region
            (2, "B2", D, "3", None, None, None, None, None),              # repeated key
            (3, "C", D, None, None, None, None, None, None),              # two NULL emails: not reported
            (-4, "D", D, None, None, None, None, None, None),             # negative id
        ],
        "b2c_orders": [(1, 1, None, None)],
        "b2c_order_items": [(10, 1, 5, 1, 1, 1, 1), (11, 99, 5, 1, 1, 1, 1)],   # orphan order
    })
    nn = [(r.table_name, r.column_name, r.row_id) for r in quality.dq_not_null(spark, src).collect()]
    assert nn == [("customers", "full_name", "1")]
    keys = {(r.table_name, r.key_value): r.occurrences for r in quality.dq_duplicate_keys(spark, src).collect()}
    assert keys == {("customers", "2"): 2}
    contacts = [(r.column_name, r.value, r.customers) for r in quality.dq_duplicate_contacts(spark, src).collect()]
    assert contacts == [("email", "A@x.test", 2)]
    orphans = {(r.reference, r.row_id, r.missing_value) for r in quality.dq_orphan_rows(spark, src).collect()}
    assert ("b2c_order_items.order_id", "11", "99") in orphans
    assert ("b2c_order_items.company_id+product_id", "10", "5|1") in orphans
    dom = {(r.table_name, r.column_name, r.row_id) for r in quality.dq_domain_violations(spark, src).collect()}
    assert ("customers", "document_id", "-4") in dom and ("customers", "region", "2") in dom
    card = {(r.table_name, r.check_name): (r.violations, r.passed)
            for r in quality.data_quality_summary(spark, src).collect()}
    assert card[("customers", "not_null")] == (1, False)
    assert card[("customers", "primary_key")] == (2, False)
    assert card[("customers", "unique_contact")] == (1, False)
    assert card[("categories", "domain")] == (0, True)
    assert ("categories", "foreign_key") not in card


def test_customers_that_share_contacts_form_groups(spark):
    # Made-up contacts: a chain over phone and email, a value many share, and values that must not link.
    rows = [
        (1, None, None), (2, "", " "), (3, "", "  "),
        (10, "555 1", "Ana@x.test"), (11, "555 1", "b@x.test"), (12, None, "B@X.test"), (13, "c@x.test", None),
        (14, None, "c@x.test"), (15, "555  1", None), (16, "9", "jos\u00e9@x.test"), (17, "8", "JOSE@x.test"),
        *[(k, "777", f"u{k}@x.test") for k in range(100, 160)], (99, "6", "u159@x.test"),
    ]
    customers = spark.createDataFrame(rows, "document_id bigint, phone string, email string")
    got = {r.document_id: (r.group_id, r.group_size)
           for r in shared_value_groups(customers, "document_id", ["phone", "email"]).collect()}

    def plain(value):
        return "".join(c for c in unicodedata.normalize("NFD", value.lower()) if not unicodedata.combining(c))

    group = {r[0]: r[0] for r in rows}
    for _ in rows:
        for column in (1, 2):
            for a in rows:
                for b in rows:
                    if (a[column] or "").strip() and b[column] and plain(a[column]) == plain(b[column]):
                        group[a[0]] = group[b[0]] = min(group[a[0]], group[b[0]])
    sizes = list(group.values())
    assert got == {k: (g, sizes.count(g)) for k, g in group.items()}


def test_fact_rows_with_broken_keys_are_reported(spark):
    facts = {
        "fact_b2b_sales": spark.createDataFrame([(1, 1, 7), (2, 9, 8)], "order_item_id bigint, company_id bigint, product_id bigint"),
        "fact_b2c_sales": spark.createDataFrame([(1, 3, 7), (2, 4, 7)], "order_item_id bigint, customer_id bigint, product_id bigint"),
    }
    dims = {name: spark.createDataFrame([(k,)], "row_key bigint")
            for name, k in (("dim_companies", 1), ("dim_customers", 3), ("dim_company_products", 7))}
    assert {tuple(r) for r in quality.fact_orphan_rows(facts, dims).collect()} == {
        ("fact_b2b_sales.company_id", 2, 9), ("fact_b2b_sales.product_id", 2, 8), ("fact_b2c_sales.customer_id", 2, 4),
    }


def test_summary_equals_the_reports_and_scans_a_table_once_for_its_rows(spark, odd_dir):
    summary = quality.data_quality_summary(spark, odd_dir)
    card = {(r.table_name, r.check_name): r.violations for r in summary.collect()}
    for check, report in (("not_null", quality.dq_not_null), ("domain", quality.dq_domain_violations)):
        counts = dict(map(tuple, report(spark, odd_dir).groupBy("table_name").count().collect()))
        assert {t: card[t, check] for t in quality.SOURCE_TABLES} == {t: counts.get(t, 0) for t in quality.SOURCE_TABLES}
    one = quality.count_row_faults(
        quality.Sources(spark, odd_dir).customers, "customers", quality.REQUIRED["customers"], quality.DOMAINS["customers"]
    )
    assert one._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
