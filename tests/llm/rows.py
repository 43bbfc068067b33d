"""Small tables of odd rows for the corpus operators.  All texts here are made up for the tests."""

PROSE = ("The river bends twice before it meets the old mill where grain was once ground for seven villages. "
         "Children still swim below the weir in July although a sign forbids it. Every autumn the parish clears "
         "fallen branches from the sluice so that winter floods pass without harm to gardens downstream. ")

HINDI = ("गाँव के बाहर एक पुराना कुआँ है जिसके पास बरगद का विशाल पेड़ खड़ा है। गर्मियों की दोपहर में बच्चे "
         "उसकी छाया में खेलते हैं और बूढ़े लोग चौपाल पर बैठकर मौसम, फसल और बाज़ार के भाव की चर्चा करते हैं। "
         "पिछले साल बारिश देर से आई थी, इसलिए किसानों ने धान की जगह बाजरा और मूँग बोने का निर्णय लिया। मेरी "
         "दादी बताती हैं कि उनके बचपन में यहाँ से रेलगाड़ी नहीं गुजरती थी और शहर पहुँचने में पूरे दो दिन लग "
         "जाते थे। अब सुबह की बस पकड़कर लोग अस्पताल, कचहरी या कॉलेज जाते हैं और शाम तक लौट आते हैं। विद्यालय "
         "की नई अध्यापिका ने पुस्तकालय शुरू किया, जहाँ कहानियों के साथ विज्ञान और इतिहास की किताबें भी मिलती "
         "हैं। शुरू में केवल चार छात्र आते थे, लेकिन धीरे धीरे उनकी संख्या बढ़कर साठ हो गई। त्योहार के दिनों "
         "में सड़कें दीपों से जगमगाती हैं, मिठाई की खुशबू हवा में घुल जाती है और दूर रहने वाले रिश्तेदार घर "
         "लौटते हैं। नदी पर बना लकड़ी का पुल पिछली बाढ़ में टूट गया था; पंचायत ने उसकी मरम्मत के लिए चंदा "
         "इकट्ठा किया और अभियंता से सलाह ली। ")
TAMIL = ("எங்கள் ஊரின் நடுவில் ஒரு பழைய கோயில் இருக்கிறது. அதன் குளத்தில் மாலை நேரத்தில் சிறுவர்கள் "
         "நீந்துவார்கள். கடந்த ஆண்டு மழை குறைவாகப் பெய்ததால் விவசாயிகள் நெல்லுக்குப் பதிலாக கம்பு விதைத்தனர். "
         "என் பாட்டி இளமையில் படித்த பள்ளி இப்போது நூலகமாக மாறிவிட்டது. அங்கே கதை, அறிவியல், வரலாறு பற்றிய "
         "புத்தகங்கள் கிடைக்கும். காலையில் பேருந்து பிடித்து மக்கள் நகரத்துக்கு வேலைக்குச் செல்கிறார்கள். "
         "திருவிழா நாட்களில் தெருக்கள் விளக்குகளால் ஒளிரும், இனிப்பின் மணம் காற்றில் பரவும், தொலைவில் வாழும் "
         "உறவினர்கள் வீடு திரும்புவார்கள். ஆற்றின் மேல் இருந்த மரப்பாலம் வெள்ளத்தில் உடைந்தது. ")
RUSSIAN = ("За околицей деревни стоит старый колодец, а рядом растёт огромная липа. Летом в её тени играют дети, "
           "пока старики обсуждают погоду, урожай и цены на рынке. В прошлом году дожди пришли поздно, поэтому "
           "вместо пшеницы посеяли гречиху. Бабушка рассказывает, что в её детстве поезда здесь не ходили и "
           "дорога до города занимала двое суток. Теперь утренний автобус везёт людей в больницу, суд или "
           "институт, а вечером возвращает обратно. Новая учительница открыла библиотеку, где есть сказки, "
           "научные журналы и книги по истории. Сначала приходили четверо учеников, потом их стало шестьдесят. "
           "По праздникам улицы светятся фонарями, пахнет пирогами, и родственники съезжаются издалека. "
           "Деревянный мост сломало половодьем; совет собрал деньги на ремонт и пригласил инженера. ")


def words(seed: int, n: int) -> str:
    """``n`` pseudo-random words that depend on ``seed`` alone."""
    state, out = seed * 7919 + 17, []
    for _ in range(n):
        state = (state * 6364136223846793005 + 1442695040888963407) % 2**64
        out.append("w" + format(state >> 40, "x"))
    return " ".join(out)


def odd_documents(spark):
    """Nulls in every column, empty, blank and long texts, repeated rows, and extra columns with clashing names."""
    rows = [
        (1, PROSE, "a"), (2, PROSE, "a"), (2, PROSE, "a"), (3, None, "b"), (4, "", None), (5, " \n\t ", "b"),
        (6, "x", "c"), (7, words(1, 30_000), "c"), (8, "é ß 中文 😀 " * 40, "c"), (None, PROSE, "a"), (None, None, None),
        (9, "AKIA " + "0" * 5000, "d"), (10, words(2, 300), "a"), (11, words(2, 298) + " changed end", "a"),
    ]
    return spark.createDataFrame([(*r, 0, "k", True, "t") for r in rows],
                                 "doc_id long, text string, source string, row int, key string, kept boolean, k0 string")
