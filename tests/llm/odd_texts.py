"""Invented texts that are hard on tokenizers."""

ODD_TEXTS = [
    None, "", " ", "  ", "   three", "a  b", "a   b", "x\n y", "x\n  y", "x \ny", "x \n", "x \n y", "tab\t tab", " lead", "trail ", "trail  ", "two  \n\n  lines",
    "don't we'll I'M 'S", "a<|endoftext|>b", "<|endoftext|>", "<|startoftext|> hi <|endoftext|>", "été ÉTÉ é ΑΣ Σ ΟΔΟΣ İstanbul ß ẞ", "日本語 テキスト 한국어", "👩‍👩‍👧 🇩🇪 ok", "a b   c d",
    "\x1c \x1d a\x1e", "\x85 \x85", "12345 1,234.50 ½ ² ٣", "word" * 700, "the cat " * 900, "!!! ... --- ***", "\0 nul \0", "A b. C, d!\nE f? (g)", "ﬁ ﬀ Å Å", "ʼn ǰ ΐ", "﻿bom", "Größe ÀÉÎÕÜ ñandú, naïve-été. ×÷ ª º ÿŸ Ø3ø",
]
