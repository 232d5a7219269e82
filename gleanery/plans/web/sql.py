"""Reference crawl queries in DuckDB SQL over the standard tables, used to independently verify the Spark plans."""

FETCH_RETRY_PLAN = """
with since_success as (
    select * from listing_pages
    qualify count(*) filter (status = 200) over (partition by url order by fetched_at desc, fetch_id desc) = 0
)
select url, count(*) as failures, last(status order by fetched_at, fetch_id) as last_status,
    max(fetched_at) as last_attempt_at, if(failures < 3, 'retry', 'give_up') as action,
    case when failures < 3 then last_attempt_at + to_seconds(pow(2, failures)) end as retry_at
from since_success group by url
"""
