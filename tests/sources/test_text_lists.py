import pytest

from tests.support.rows import values
from tests.support.sessions import settings
from trastienda.sources.text_lists import read_request_list

MIXED_LINES = " a \r\n\n#b\rc\t\n\xa0\n  # d\na"


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("orders", ["a", "#b", "c", "\xa0", "# d", "a"]),
        ("users", ["a", "c", "\xa0", "a"]),
    ],
)
def test_handles_line_endings_blank_lines_and_comments(spark, tmp_path, kind, expected):
    (tmp_path / "list.txt").write_bytes(MIXED_LINES.encode())
    requests = read_request_list(spark, str(tmp_path / "list.txt"), kind)
    assert values(requests, "request_no", "request_key") == list(enumerate(expected, 1))


def test_preserves_line_order_across_file_splits_and_partitions(
    spark, tmp_path, like_a_cluster
):
    line_counts = {"a b": 3, "a!": 900, "a+": 0, "z": 40, "~": 500}
    lines_by_file = {
        name: [f"{name}{i}" for i in range(count)]
        for name, count in line_counts.items()
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines), "utf-8")
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, split_conf):
        requests = read_request_list(spark, str(tmp_path), "orders")
    expected = [text for lines in lines_by_file.values() for text in lines]
    assert values(requests, "request_no", "request_key") == list(enumerate(expected, 1))


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_request_list(spark, str(tmp_path / "absent.txt"), "users")


def test_hidden_file_raises(spark, tmp_path):
    (tmp_path / "_ids.txt").write_text("a")
    with pytest.raises(ValueError, match="hidden"):
        read_request_list(spark, str(tmp_path / "_ids.txt"), "orders")
    with pytest.raises(ValueError, match="hidden"):
        read_request_list(spark, str(tmp_path), "orders")


@pytest.mark.parametrize(
    "name", ["orders[1].txt", "orders?.txt", "orders{1,2}.txt", "o*"]
)
def test_file_name_is_not_expanded_as_glob(spark, tmp_path, name):
    (tmp_path / name).write_text("own")
    (tmp_path / "orders1.txt").write_text("other")
    requests = read_request_list(spark, str(tmp_path / name), "orders")
    assert values(requests, "request_key") == ["own"]
