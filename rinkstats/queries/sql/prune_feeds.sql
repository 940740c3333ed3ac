WITH needed(feed, ingest_seq) AS (
    SELECT feed, max(ingest_seq) FROM landed_documents
    WHERE request IS NOT NULL GROUP BY feed, request
    UNION
    SELECT feed, max(ingest_seq)
    FROM landed_documents ANTI JOIN check_required_fields USING (feed, ingest_seq)
    WHERE feed IN ('team_feed', 'profile_feed') GROUP BY feed, request)
SELECT DISTINCT feed, ingest_seq, if(needed.feed IS NULL, 'archive', 'live') AS place, fetched_at,
       coalesce(entries, 0)::BIGINT AS entries
FROM landed_documents LEFT JOIN needed USING (feed, ingest_seq)
