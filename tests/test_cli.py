import pytest

from martsmith.cli import main


def test_failed_audit_exits_with_error_code(store, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["audit-marketplace", store.root])
    assert exc_info.value.code == 1 and "etl_control" in capsys.readouterr().out
