(v2themes IS NOT NULL AND v2themes <> '') DESC,
length(coalesce(v2themes, '') || coalesce(v2organizations, '') ||
       coalesce(v2persons, '') || coalesce(v2locations, '')) DESC,
gkgrecordid ASC NULLS LAST, date ASC NULLS LAST,
sourcecollectionidentifier ASC NULLS LAST, sourcecommonname ASC NULLS LAST,
documentidentifier ASC NULLS LAST, v2tone ASC NULLS LAST, v2themes ASC NULLS LAST,
v2organizations ASC NULLS LAST, v2persons ASC NULLS LAST,
v2locations ASC NULLS LAST, amounts ASC NULLS LAST, quotations ASC NULLS LAST,
allnames ASC NULLS LAST
