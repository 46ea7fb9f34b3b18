-- Per invoice of the days that both extracts cover: lines in both, in one only, and with other prices.
with lines as (
    select distinct 'archive' as source, invoice, stock_code, quantity, invoice_date, customer_id::bigint as customer_id, price
    from invoice_lines_archive
    union all
    select distinct 'current', invoice, stock_code, quantity, invoice_date, customer_id::bigint, price
    from invoice_lines
),
overlap as (
    select distinct invoice from lines where invoice_date::date between date '2010-12-01' and date '2010-12-09'
),
compared as (
    select
        invoice,
        list_sort(list(coalesce(price::varchar, 'none')) filter (source = 'archive')) as archive_prices,
        list_sort(list(coalesce(price::varchar, 'none')) filter (source = 'current')) as current_prices
    from lines
    where invoice in (select invoice from overlap)
    group by invoice, stock_code, quantity, invoice_date, customer_id
)
select
    invoice,
    count(*) filter (archive_prices is not null and current_prices is not null) as shared_lines,
    count(*) filter (current_prices is null) as archive_only_lines,
    count(*) filter (archive_prices is null) as current_only_lines,
    count(*) filter (archive_prices <> current_prices) as price_conflicts
from compared
group by invoice
