-- Tags, prices and title of each page's raw text.
select
    page_id,
    (len(string_split(coalesce(html, ''), '<div')) - 1)::int as div_count,
    (len(string_split(coalesce(html, ''), '<h6')) - 1)::int as heading_count,
    (len(string_split(coalesce(html, ''), '<img')) - 1)::int as image_count,
    len(regexp_extract_all(coalesce(html, ''), '\$ \d'))::int as price_count,
    heading_count >= 6 and price_count >= 6 as has_listing,
    coalesce(regexp_extract_all(html, '(?s)<title>(.*)</title>', 1)[1], html) as title
from market_pages
