-- The first arrival of each scraped sale.
select min(scrape_seq) as scrape_seq, * exclude (scrape_seq), count(*) as copies from card_trades group by all
