-- Each card's sales, each hashed together with the hash before.
with recursive blocks as (
    select
        [athlete, card_set, serial_no] as card,
        scrape_seq,
        row_number() over (partition by athlete, card_set, serial_no order by scrape_seq) as block_no,
        concat(seller_name, '|', buyer_name, '|', price, '|', date_time) as payload
    from card_trades
    where athlete is not null and card_set is not null and serial_no is not null
),
linked as (
    select
        card, scrape_seq, block_no, 'Genesis Block' as previous_hash, sha256(payload || '-Genesis Block') as block_hash
    from blocks where block_no = 1
    union all
    select blocks.card, blocks.scrape_seq, blocks.block_no, block_hash, sha256(payload || '-' || block_hash)
    from linked join blocks on blocks.card = linked.card and blocks.block_no = linked.block_no + 1
)
select * exclude (card) from linked
