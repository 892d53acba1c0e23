from txnrisk import cli
from txnrisk.llm import jobs

cli.main(parser=cli.build_parser(cli.get_module_jobs(jobs), "txnrisk.llm"))
