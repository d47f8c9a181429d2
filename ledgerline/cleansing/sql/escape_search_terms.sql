-- Each athlete and card set as an escaped search term.
select distinct
    athlete,
    card_set,
    regexp_replace(athlete || ' ' || card_set, '([-\]\\^$*.])', '\\\1', 'g') as pattern_term,
    replace(athlete || ' ' || card_set, '&', '\&') as web_term,
    replace(athlete || ' ' || card_set, ' ', '%20') as url_term
from card_trades
where athlete is not null and card_set is not null
