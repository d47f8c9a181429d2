-- Every event comes back unchanged, as often as it was sent.
select * from events
