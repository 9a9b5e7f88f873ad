"""End-to-end report tests, from JSON input to JSON output. All customers, keys and malformed files are synthetic."""

import gzip
import io
import json
import urllib.error
import urllib.request
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.report.business import business_report, publish_report
from tallyhouse.plans.report.integrity import FeedValidationError
from tallyhouse.plans.report.payload import report_payload
from tallyhouse.plans.report.sales import get_top_customers, top_products
from tallyhouse.plans.report.submission import measured_report_submission
from tallyhouse.session import setting
from tallyhouse.sources import json_files
from tallyhouse.sources.feeds import Feeds, read_feed
from tallyhouse.sources.tables import CUSTOMERS, ORDERS, PRODUCTS, SCHEMAS, table_path
from tallyhouse.storage.files import HadoopFiles
from tallyhouse.storage.versions import read_published
from tests.support import (
    at,
    read_visible_files,
    create_dataframe,
    read_json_lines,
    collect_sorted_rows,
    write_tables,
)

SHOP_TABLES = {
    "customers": [
        {"id": "k1", "name": "Old Name"},
        {"id": "k2", "name": None},
        {"id": "k1", "name": 'Zoë "Z"'},
    ],
    "products": [
        {"id": 1, "name": "Lamp", "price": 10},
        {"id": 2, "name": "Unsold", "price": None},
        {"id": 3, "name": "Boot", "price": 0.1},
        {"id": 1, "name": "Lamp II", "price": 12},
    ],
    "orders": [
        {
            "id": "a",
            "customer_id": "k2",
            "product_id": 3,
            "quantity": 3,
            "date": "never",
        },
        {"id": "b", "customer_id": "k1", "product_id": 1, "quantity": 2},
        {"id": "b", "customer_id": "k1", "product_id": 1, "quantity": 2},
        {"id": "c", "customer_id": "k1", "product_id": 1, "quantity": -1},
    ],
    "shipments": [
        {"carrier": "Swift", "status": "delivered", "late": True},
        {"carrier": None, "status": "lost", "late": "false"},
        {"carrier": "Swift", "status": "packing", "late": False},
    ],
    "returns": [
        {"reason": "worn", "refund": 0.1},
        {"reason": "broken", "refund": 5},
        {"reason": "worn", "refund": 0.2},
    ],
}


def carrier(name, on_time, delayed, undelivered):
    return {
        "total_shipments": on_time + delayed + undelivered,
        "on_time_deliveries": on_time,
        "delayed_shipments": delayed,
        "carrier": name,
        "undelivered_shipments": undelivered,
    }


EXPECTED_REPORT = {
    "top_5_customers_by_total_spend": [
        {"customer_id": "k1", "customer_name": 'Zoë "Z"', "total_spent": 36.0},
        {"customer_id": "k2", "customer_name": None, "total_spent": 0.3},
    ],
    "top_5_products_by_revenue": [
        {"product_id": "1", "product_name": "Lamp II", "total_revenue": 36.0},
        {"product_id": "3", "product_name": "Boot", "total_revenue": 0.3},
    ],
    "shipping_performance_by_carrier": [
        carrier("Swift", 1, 0, 1),
        carrier(None, 0, 1, 0),
    ],
    "return_reason_analysis": [
        {"reason": "worn", "total_returns": 2, "total_refund_amount": 0.3},
        {"reason": "broken", "total_returns": 1, "total_refund_amount": 5.0},
    ],
}

UNMATCHED_ORDER = {"customer_id": "K1", "product_id": 1, "quantity": 1}


@pytest.fixture
def shop(spark, tmp_path, monkeypatch):
    """Write the five feed files, set their path environment variables and return the paths by feed name."""
    paths = {feed_name: tmp_path / f"{feed_name}.json" for feed_name in SHOP_TABLES}
    for feed_name, path in paths.items():
        path.write_text(json.dumps(SHOP_TABLES[feed_name], indent=2))
        monkeypatch.setenv(f"{feed_name.upper()}_PATH", str(path))
    monkeypatch.delenv("EVALUATOR_URL", raising=False)
    return paths


@pytest.fixture
def evaluator(monkeypatch):
    """Mock the evaluator endpoint and return the list of captured (request, body) pairs."""
    requests = []

    def fake_urlopen(request, timeout):
        requests.append((request, b"".join(request.data)))
        return io.BytesIO(b'{"score": 1}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("EVALUATOR_URL", "https://evaluator.invalid/submit")
    monkeypatch.setenv("API_KEY", "made-up-key")
    return requests


def read_json(*parts):
    return json.loads(Path(*parts).read_text())


@pytest.mark.parametrize("flags", [[], ["--strict"]])
def test_builds_report_from_json_feeds(shop, out, flags):
    assert main(["report", "--output-dir", out, *flags]) == 0
    assert json.dumps(read_json(out, "report.json")) == json.dumps(EXPECTED_REPORT)


def test_cli_argument_overrides_env_var_and_rerun_overwrites_report(
    shop, out, empty_dir
):
    main(["report", "--output-dir", out])
    main(["report", "--output-dir", out, "--orders", table_path(empty_dir, ORDERS)])
    no_sales = {"top_5_customers_by_total_spend": [], "top_5_products_by_revenue": []}
    assert read_json(out, "report.json") == EXPECTED_REPORT | no_sales


def test_empty_feeds_produce_empty_report_sections(spark, empty_dir, out):
    business_report(spark, empty_dir, out)
    assert read_json(out, "report.json") == {section: [] for section in EXPECTED_REPORT}


def test_invalid_records_are_quarantined_with_cause(spark, shop, out):
    invalid_orders = [
        UNMATCHED_ORDER,
        {"customer_id": "k1", "product_id": 2, "quantity": 1},
        {**UNMATCHED_ORDER, "quantity": "1"},
    ]
    shop["orders"].write_text(json.dumps(SHOP_TABLES["orders"] + invalid_orders))
    shop["returns"].write_text(
        json.dumps([{"reason": "broken"}, *SHOP_TABLES["returns"]])
    )
    main(["report", "--output-dir", out])
    assert read_json(out, "report.json") == EXPECTED_REPORT
    quarantined_rows = collect_sorted_rows(read_published(spark, f"{out}/quarantine"))
    assert [row[:3] for row in quarantined_rows] == [
        ("orders", 5, "unknown_customer"),
        ("orders", 6, "unpriced_product"),
        ("orders", 7, "order_without_quantity"),
        ("returns", 1, "return_without_refund"),
    ]
    assert [row[3] for row in quarantined_rows] == [
        *map(json.dumps, invalid_orders),
        '{"reason": "broken"}',
    ]


def test_failed_strict_run_preserves_previous_report_and_is_logged(shop, out):
    strict_args = ["report", "--output-dir", out, "--strict"]
    main(strict_args)
    shop["orders"].write_text(json.dumps([UNMATCHED_ORDER]))
    assert main(strict_args) == 1
    shop["orders"].write_text("[{")
    with pytest.raises(Exception, match="malformed JSON in .*orders.json"):
        main(strict_args)
    assert read_json(out, "report.json") == EXPECTED_REPORT
    run_log = sorted(
        read_json_lines(f"{out}/run_log"), key=lambda entry: entry["timestamp"]
    )
    assert [entry["status"] for entry in run_log[:2]] == [
        "success",
        "failed: unknown_customer (1)",
    ]
    assert run_log[2]["status"].startswith("failed: ") and all(
        entry["duration_sec"] > 0 for entry in run_log
    )


def test_interrupted_run_leaves_no_partial_report(shop, out, monkeypatch):
    def interrupt_write(files, parts, path):
        Path(path).write_text("{")
        raise KeyboardInterrupt

    monkeypatch.setattr(HadoopFiles, "concatenate", interrupt_write)
    with pytest.raises(KeyboardInterrupt):
        main(["report", "--output-dir", out])
    assert [path.name for path in Path(out).iterdir()] == ["quarantine"]


def test_top_customers_breaks_ties_by_first_order_and_enforces_limit(spark):
    orders_df = create_dataframe(
        spark,
        ORDERS,
        [{"customer_id": key, "product_id": 1, "quantity": 1} for key in "fbeadc"],
    )
    customers_df = create_dataframe(spark, CUSTOMERS, [{"id": key} for key in "abcdef"])
    top_customers_df = get_top_customers(
        orders_df,
        create_dataframe(spark, PRODUCTS, [{"id": 1, "price": 1}]),
        customers_df,
    )
    assert collect_sorted_rows(top_customers_df, "pos", "customer_id") == list(
        enumerate("fbead", 1)
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " ",
        '[{"id": "a"}',
        '{"id": "a"}',
        '[{"id": "a"}] x',
        '[{"id": "a"}, 3]',
        "[{},]",
        "[{}],[{}]",
        "[1e99]",
    ],
)
def test_read_feed_raises_on_malformed_json(spark, tmp_path, text):
    (tmp_path / "customers.json").write_text(text)
    with pytest.raises(Exception, match="malformed JSON"):
        read_feed(spark, "customers", str(tmp_path / "customers.json")).collect()


def test_read_feed_raises_when_glob_matches_empty_file(spark, tmp_path):
    (tmp_path / "a.json").write_text("[{}]")
    (tmp_path / "b.json").touch()
    with pytest.raises(Exception, match="malformed JSON in .*b.json"):
        read_feed(spark, "customers", f"{tmp_path}/*.json")


def test_large_and_compressed_files_are_streamed_in_order(spark, tmp_path, monkeypatch):
    def encode_customers(customer_ids):
        return json.dumps(
            [{"id": customer_id, "name": '"}, {\\'} for customer_id in customer_ids]
        ).encode()

    (tmp_path / "a ä.json").write_bytes(encode_customers(range(3000)))
    (tmp_path / "b.json.gz").write_bytes(gzip.compress(encode_customers([3000])))
    (tmp_path / "c.json.gz").write_bytes(
        gzip.compress(encode_customers(range(3001, 4000)))
    )
    monkeypatch.setattr(json_files, "WHOLE_FILE_BYTES", 500)
    rows = collect_sorted_rows(
        read_feed(spark, "customers", str(tmp_path)), "seq", "id", "name"
    )
    assert [row[1:] for row in rows] == [
        (str(customer_id), '"}, {\\') for customer_id in range(4000)
    ]


@pytest.mark.parametrize("suffix", ["json", "jsonl"])
def test_record_order_is_preserved_across_files_and_splits(spark, tmp_path, suffix):
    for name, customer_ids in [
        ("b b", range(3, 900)),
        ("c", range(900, 1000)),
        ("a", range(3)),
    ]:
        records = [json.dumps({"id": customer_id}) for customer_id in customer_ids]
        (tmp_path / f"{name}.{suffix}").write_text(
            "\n".join(records) if suffix == "jsonl" else f"[{','.join(records)}]"
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        rows = collect_sorted_rows(
            read_feed(spark, "customers", str(tmp_path)), "seq", "id"
        )
    assert [key for _, key in rows] == [str(customer_id) for customer_id in range(1000)]
    assert len({seq for seq, _ in rows}) == 1000


def test_schema_override_allows_fractional_values(spark, shop, out):
    shop["orders"].write_text(
        json.dumps([{"customer_id": "k1", "product_id": 1, "quantity": 0.5}])
    )
    shop["products"].write_text(json.dumps([{"id": 1, "price": 2.345}]))
    schemas = {
        "orders": SCHEMAS[ORDERS].replace("quantity bigint", "quantity decimal(12,3)"),
        "products": SCHEMAS[PRODUCTS].replace("(18,2)", "(12,3)"),
    }
    publish_report(
        Feeds.from_paths(
            spark, {feed_name: str(path) for feed_name, path in shop.items()}, schemas
        ),
        out,
    )
    assert (
        read_json(out, "report.json")["top_5_products_by_revenue"][0]["total_revenue"]
        == 1.1725
    )


def test_cli_schema_override_supports_decimals_and_string_product_ids(shop, out):
    shop["orders"].write_text(
        json.dumps([{"customer_id": "k1", "product_id": "sku-1", "quantity": 0.5}])
    )
    shop["products"].write_text(json.dumps([{"id": "sku-1", "price": 2.345}]))
    shop["returns"].write_text(json.dumps([{"refund": 1.005}]))
    orders_schema = (
        "id string, customer_id string, product_id string, quantity decimal(9,1)"
    )
    products_schema = "id string, name string, price decimal(9,3)"
    main(
        [
            "report",
            "--output-dir",
            out,
            "--schema",
            "orders",
            orders_schema,
            "--schema",
            "products",
            products_schema,
        ]
    )
    report = read_json(out, "report.json")
    (top_product,) = report["top_5_products_by_revenue"]
    assert (top_product["product_id"], top_product["total_revenue"]) == (
        "sku-1",
        1.1725,
    )
    assert report["return_reason_analysis"][0]["total_refund_amount"] == 1.005
    with pytest.raises(TypeError, match="product_id has different types"):
        main(
            [
                "report",
                "--output-dir",
                out,
                "--schema",
                "orders",
                orders_schema,
                "--schema",
                "products",
                SCHEMAS[PRODUCTS],
            ]
        )


def listed(output_dir, section):
    return [
        tuple(entry.values()) for entry in read_json(output_dir, "report.json")[section]
    ]


def test_preserves_json_id_types_and_numeric_precision(shop, out):
    shop["customers"].write_text(
        '[{"id": 7, "name": "Number"}, {"id": "7", "name": "Text"}]'
    )
    shop["products"].write_text('[{"id": "sku-1", "price": 6e4}]')
    shop["orders"].write_text(
        '[{"customer_id": 7.0, "product_id": "sku-1", "quantity": 1.2345},'
        ' {"customer_id": "7", "product_id": "sku-1", "quantity": 0.0004}]'
    )
    assert main(["report", "--output-dir", out, "--strict"]) == 0
    assert listed(out, "top_5_customers_by_total_spend") == [
        ("7", "Number", 74_070),
        ("7", "Text", 24),
    ]
    assert listed(out, "top_5_products_by_revenue") == [("sku-1", None, 74_094)]


def test_ranking_is_exact_to_60_decimal_places(shop, out):
    order_template = '{"customer_id": "%s", "product_id": 1, "quantity": %s}'
    shop["orders"].write_text(
        f"[{order_template % ('k1', 1)}, {order_template % ('k2', '1.' + '1'.zfill(60))}]"
    )
    main(["report", "--output-dir", out])
    assert [entry[0] for entry in listed(out, "top_5_customers_by_total_spend")] == [
        "k2",
        "k1",
    ]


def test_explicit_schema_returns_null_instead_of_rounding(spark, tmp_path):
    (tmp_path / "products.json").write_text(
        '[{"price": 2.345}, {"price": 2.340}, {"price": 25e-1}]'
    )
    products_df = read_feed(spark, "products", str(tmp_path), SCHEMAS[PRODUCTS])
    assert [
        price and float(price)
        for _, price in collect_sorted_rows(products_df, "seq", "price")
    ] == [None, 2.34, 2.5]


def test_top_products_handles_total_quantity_beyond_bigint_range(spark, tmp_path):
    orders = [{"product_id": 1, "quantity": 2**62}] * 2
    input_dir = write_tables(
        tmp_path, shop_orders=orders, shop_products=[{"id": 1, "price": 2}]
    )
    assert collect_sorted_rows(top_products(spark, input_dir), "total_revenue") == [
        (2.0**64,)
    ]


def test_fractional_quantities_and_prices_work_without_explicit_schema(shop, out):
    shop["orders"].write_text(
        json.dumps([{"customer_id": "k1", "product_id": 1, "quantity": 0.5}])
    )
    shop["products"].write_text(json.dumps([{"id": 1, "price": 2.345}]))
    assert main(["report", "--output-dir", out, "--strict"]) == 0
    assert (
        read_json(out, "report.json")["top_5_customers_by_total_spend"][0][
            "total_spent"
        ]
        == 1.1725
    )


def test_payload_contains_report_and_latest_successful_run_metrics(
    spark, tmp_path, out
):
    runs = [(run_id, "build_shop_report", at(0), at(2), None) for run_id in (7, 8)]
    runs += [
        (9, "build_shop_report", at(0), at(3), "broke"),
        (10, "tidy", at(0), at(3), None),
    ]
    for refund in (1, 2):
        input_dir = write_tables(
            tmp_path / str(refund), job_runs=runs, shop_returns=[{"refund": refund}]
        )
        report_payload(spark, input_dir, out)
    assert list(read_visible_files(out)) == ["outbox/run-8.json"]
    expected_reasons = [
        {"reason": None, "total_returns": 1, "total_refund_amount": 2.0}
    ]
    assert read_json(out, "outbox", "run-8.json") == {
        "business_metrics": {section: [] for section in EXPECTED_REPORT}
        | {"return_reason_analysis": expected_reasons},
        "performance_metrics": {
            "duration_sec": 2.0,
            "cpu_avg": None,
            "memory_avg": None,
            "sample_count": 0,
            "status": "success",
        },
    }


def test_submit_logs_run_metrics_and_sends_payload(shop, evaluator, out, capsys):
    main(["submit", "--output-dir", out, "--strict"])
    ((request, body),) = evaluator
    (log_entry,) = read_json_lines(f"{out}/run_log")
    payload = json.loads(body)
    assert request.get_header("Authorization") == "made-up-key"
    assert request.get_header("Content-length") == str(len(body))
    assert payload["business_metrics"] == EXPECTED_REPORT
    assert payload["performance_metrics"].items() <= log_entry.items()
    assert (
        log_entry["status"] == "success"
        and log_entry["sample_count"] > 1
        and log_entry["memory_max"] > 0
    )
    assert '{"score": 1}' in capsys.readouterr().out


def test_missing_evaluator_url_fails_cli_and_skips_job_submission(
    spark, shop, awkward_dir, out
):
    with pytest.raises(ValueError, match="EVALUATOR_URL"):
        main(["submit", "--output-dir", out])
    result = measured_report_submission(spark, awkward_dir, out).first()
    assert not result.submitted and result.reply is None
    assert list(read_visible_files(f"{out}/outbox")) == [result.payload_file]


def test_failed_run_is_logged_and_not_submitted(shop, evaluator, out):
    shop["orders"].write_text(json.dumps([UNMATCHED_ORDER]))
    with pytest.raises(FeedValidationError):
        main(["submit", "--output-dir", out, "--strict"])
    assert [entry["status"] for entry in read_json_lines(f"{out}/run_log")] == [
        "failed: unknown_customer (1)"
    ]
    assert not evaluator


def test_failed_submission_raises_and_retains_payload(
    shop, evaluator, out, monkeypatch
):
    def raise_url_error(request, timeout):
        raise urllib.error.URLError("refused")

    monkeypatch.setattr(urllib.request, "urlopen", raise_url_error)
    with pytest.raises(urllib.error.URLError):
        main(["submit", "--output-dir", out])
    assert len(read_visible_files(f"{out}/outbox")) == 1


def test_submit_requires_api_key(shop, evaluator, out, monkeypatch):
    monkeypatch.delenv("API_KEY")
    with pytest.raises(ValueError, match="API_KEY"):
        main(["submit", "--output-dir", out])
