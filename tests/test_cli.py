from bazaar.__main__ import available_jobs, main


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(available_jobs()) >= 70
    assert any(line.startswith("fact_order_items ") for line in listed)
