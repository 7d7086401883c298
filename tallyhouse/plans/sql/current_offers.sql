-- Each offer's latest image.
SELECT DISTINCT ON (offer_id) * FROM special_offers ORDER BY seen_at DESC
