-- Every finding on the stored hash chains.
with blocks as (
    select * from card_blocks left join (select chain_id, block_count, head_hash from card_chains) using (chain_id)
),
single as (
    select chain_id, block_no, 'altered' as finding from blocks
    where block_hash is distinct from
        sha256(concat(seller_name, '|', buyer_name, '|', price, '|', date_time, '-', previous_hash))
    union
    select chain_id, block_no, 'unlinked' from blocks
    where block_no = 1 and previous_hash is distinct from 'Genesis Block'
    union
    select own.chain_id, own.block_no, 'unlinked'
    from blocks as own
    join blocks as prior on prior.chain_id = own.chain_id and prior.block_no = own.block_no - 1
    where own.block_no <> 1
    group by own.block_id, own.chain_id, own.block_no
    having count(*) filter (where prior.block_hash = own.previous_hash) = 0
    union
    select chain_id, block_no, 'repeated' from blocks group by chain_id, block_no having count(*) > 1
    union
    select chain_id, block_no, 'extra' from blocks where block_count is null or block_no not between 1 and block_count
    union
    select chain_id, block_no, 'wrong_head' from blocks
    where block_no = block_count and block_hash is distinct from head_hash
),
fence_posts as (
    select chain_id, block_no from blocks where block_no between 1 and block_count
    union
    select chain_id, unnest([0, block_count + 1]) from card_chains where block_count > 0
)
select chain_id, block_no, finding, block_no as last_block_no from single
union all
select chain_id, block_no + 1, 'missing', lead(block_no) over (partition by chain_id order by block_no) - 1 as last_no
from fence_posts
qualify last_no > block_no
