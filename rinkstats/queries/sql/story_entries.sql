-- Every goal entry of every distinct story, valid or not.
SELECT game_id, ingest_seq, is_current, b.periodDescriptor.number AS period, block_place,
       unnest(b.goals) AS g, generate_subscripts(b.goals, 1) AS goal_place
FROM story_blocks
