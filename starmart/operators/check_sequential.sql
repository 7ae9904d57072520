-- Reference: page numbers that do not follow the previous page of a daily pull.
select page_id, entity, page_no, previous_page_no from (
    select page_id, entity, page_no, lag(page_no) over (partition by entity, cast(fetched_at as date) order by fetched_at) as previous_page_no
    from api_pages
) where previous_page_no is not null and page_no <> previous_page_no + 1
